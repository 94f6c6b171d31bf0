"""Published versions: complete tables after a stop anywhere, and erasure that reaches every table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from test_state_jobs import codes
from playlog.plans import published
from playlog.plans.gold import gold_schema
from playlog.plans.rollups import rollup_schema
from playlog.plans.silver import silver_schema
from playlog.sinks.versions import Change, Versions
from playlog.specs import CATALOG_SCHEMA, KINDS, SPECS

T0 = 1772409600000  # 2026-03-02 00:00 UTC
DAY = 86_400_000


@pytest.fixture()
def lake(spark):
    return Versions(spark, tempfile.mkdtemp(prefix="playlog-versions-"))


def test_versions_stay_as_they_were(spark, lake):
    schema = spark.createDataFrame([], "v int, day string").schema
    rows = lambda version: sorted(map(tuple, version.read("t", schema).collect()), key=str)
    put = lambda change, data, **how: change.write("t", spark.createDataFrame(data, schema), ["day"], **how)
    assert lake.latest().number == 0 and rows(lake.latest()) == []
    with lake.change() as change:
        put(change, [(1, "a"), (2, "b"), (3, None)])
        change.write("whole", spark.range(3))
    with lake.change() as change:
        put(change, [(4, "b")], replaces=["day=a"])
        assert rows(change) == [(3, None), (4, "b")]
        put(change, [(5, "b")], append=True)
    with pytest.raises(RuntimeError), lake.change() as change:
        put(change, [(9, "a")])
        raise RuntimeError("stopped before it was published")
    with lake.change():
        pass
    assert lake.numbers() == [1, 2]
    assert rows(lake.version(1)) == [(1, "a"), (2, "b"), (3, None)]
    assert rows(lake.latest()) == [(3, None), (4, "b"), (5, "b")]
    assert lake.latest().read("whole", spark.range(0).schema).count() == 3
    with pytest.raises(RuntimeError), lake.change() as late:
        with lake.change() as first:
            put(first, [(6, "c")])
        put(late, [(7, "c")])
    assert rows(lake.latest())[-1] == (6, "c")


def events(spark, kind, rows):
    """Events of (ts, userId, landing day, page or None)."""
    full = []
    for ts, user, landed, page in rows:
        given = {"ts": ts, "userId": user, "level": "free", "state": "CA", "page": page, "artist": "A", "song": "x"}
        full.append((*(given.get(n) for n in SPECS[kind].field_names), None, landed))
    return spark.createDataFrame(full, SPECS[kind].schema.add("arrived_at", "timestamp").add("landing_date", "string"))


def contents(lake):
    """All derived tables of the latest version, as sorted rows."""
    version, out = lake.latest(), {}
    schemas = {f"silver/{k}": silver_schema(k) for k in KINDS} | {f"rollup/{k}": rollup_schema(k) for k in KINDS}
    for table, schema in (schemas | {"gold/listen": gold_schema()}).items():
        out[table] = sorted(map(tuple, version.read(table, schema).collect()), key=str)
    return out


def test_erased_users_leave_every_table(spark, lake):
    song = ("S1", "x", "A", "AR", "R", 2000, 1.0, 1, 0.5, -3.0, 1, 100.0, 0.1, 0.2)
    catalog = spark.createDataFrame([song, song], CATALOG_SCHEMA)
    rows = [(T0, 1, "2026-03-02", "Home"), (T0 + DAY, 1, "2026-03-03", "Cancellation Confirmation"), (T0, 2, "2026-03-02", "Home"),
            (T0, 2, "2026-03-04", "Home"), (None, 1, "2026-03-02", "Home"), (T0 + 2 * DAY, None, "2026-03-04", "Cancellation Confirmation")]
    bronze = {k: events(spark, k, rows) for k in KINDS}
    published.publish_events(lake, bronze, codes(spark), catalog)
    gone = published.cancelled_users(lake.latest())
    affected = published.erase_users(lake, gone, codes(spark), catalog)
    assert affected == dict.fromkeys(KINDS, ["2026-03-02", "2026-03-03", "__HIVE_DEFAULT_PARTITION__"])

    kept = Versions(spark, tempfile.mkdtemp(prefix="playlog-versions-"))
    left = {k: df.where(F.col("userId").isNull() | (F.col("userId") != 1)) for k, df in bronze.items()}
    published.publish_events(kept, left, codes(spark), catalog)
    assert contents(lake) == contents(kept)
    assert published.erase_users(lake, gone, codes(spark), catalog) == {} and lake.latest().number == 2


def test_erasure_counts_only_erased_listeners_again(spark, lake, monkeypatch):
    counted, rollup = [], published.daily_rollup
    views = events(spark, "page_view", [(T0, user, "2026-03-02", "Home") for user in (1, 2, 3)])
    catalog = spark.createDataFrame([], CATALOG_SCHEMA)
    published.publish_events(lake, {"page_view": views.withColumn("registration", F.col("userId"))}, codes(spark), catalog)
    monkeypatch.setattr(published, "daily_rollup", lambda rows, spec: counted.append(rows.count()) or rollup(rows, spec))
    left = lambda: sorted((r.registration, r.stateName, r["count"])
                          for r in lake.latest().read("rollup/page_view", rollup_schema("page_view")).collect())
    user = lambda number: spark.createDataFrame([(number,)], "userId long")
    published.erase_users(lake, user(1), codes(spark), catalog)
    assert counted == [0] and left() == [(2, "California", 1), (3, "California", 1)]
    renamed = spark.createDataFrame([("CA", "Golden State")], "stateCode string, stateName string")
    published.erase_users(lake, user(2), renamed, catalog)  # other region names: the whole day is counted again
    assert counted == [0, 1] and left() == [(3, "Golden State", 1)]


@pytest.mark.parametrize("stopped_at", [1, 2, 3])
def test_readers_see_whole_tables_wherever_a_job_stops(spark, lake, monkeypatch, stopped_at):
    catalog = spark.createDataFrame([("S1", "x", "A", "AR", "R", 2000, 1.0, 1, 0.5, -3.0, 1, 100.0, 0.1, 0.2)], CATALOG_SCHEMA)
    plays = {"listen": events(spark, "listen", [(T0, 1, "2026-03-02", None), (T0 + 5, 1, "2026-03-03", None)])}
    published.publish_landing_day(lake, plays, codes(spark), catalog, "2026-03-02")
    before, real, writes = contents(lake), Change.write, []

    def stopping(self, *args, **kwargs):
        writes.append(args[0])
        written = real(self, *args, **kwargs)
        if len(writes) == stopped_at:
            raise OSError("the job stopped here")
        return written

    with monkeypatch.context() as patched:
        patched.setattr(Change, "write", stopping)
        with pytest.raises(OSError):
            published.publish_landing_day(lake, plays, codes(spark), catalog, "2026-03-03")
    assert contents(lake) == before
    for _ in range(2):  # publishing the day again changes nothing more
        published.publish_landing_day(lake, plays, codes(spark), catalog, "2026-03-03")
        after = contents(lake)
        assert [len(after[t]) for t in ("silver/listen", "gold/listen", "rollup/listen")] == [2, 2, 1]
        assert after["rollup/listen"][0][-2] == 2


def test_late_plays_are_added_to_their_day(spark, lake):
    song = ("S1", "x", "A", "AR", "R", 2000, 1.0, 1, 0.5, -3.0, 1, 100.0, 0.1, 0.2)
    catalog = spark.createDataFrame([song], CATALOG_SCHEMA)
    days = ["2026-03-02", "2026-03-03", "2026-03-04"]
    rows = [(T0, 1, days[0], None), (T0 + 3_600_000, 1, days[0], None), (T0 + 5, 1, days[1], None), (T0 + 6, 1, days[2], None)]
    plays = {"listen": events(spark, "listen", rows)}
    gold = lambda **how: lake.latest().read("gold/listen", gold_schema(), **how).count()
    counts = lambda: sorted(r[-2] for r in contents(lake)["rollup/listen"])
    for day in days[:2]:
        published.publish_landing_day(lake, plays, codes(spark), catalog, day)
    assert (gold(), gold(newest=True), counts()) == (3, 1, [1, 2])  # only the late play was joined
    twice = spark.createDataFrame([song, song], CATALOG_SCHEMA)
    published.publish_landing_day(lake, plays, codes(spark), twice, days[2])
    assert (gold(), gold(newest=True), counts()) == (8, 8, [2, 6])  # another catalog: the whole day is joined again


def test_erasure_and_versions_match_reference_sql(spark, duck, sf01):
    assert_same_rows(published.erase_cancelled_users(spark, sf01), duck, published.ERASE_CANCELLED_USERS_SQL)
    assert_same_rows(published.lake_versions(spark, sf01), duck, published.LAKE_VERSIONS_SQL)
