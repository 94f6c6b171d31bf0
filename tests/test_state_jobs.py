"""Laws of the jobs that keep state: reruns, late rows, appends, upserts and merges.

Every input here is built by the test from a few rows, odd ones included
(NULL time, NULL and unknown region codes, padded codes, repeated rows).
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck_for
from playlog.operators.enrich import add_state_name, join_songs
from playlog.operators.rollup import hourly_rollup, slice_rollup
from playlog.plans import profiles, refresh, rollups, silver, subscriptions
from playlog.plans.compaction import compact_partitions, partition_files
from playlog.sinks.lake import APPEND, path_exists
from playlog.sinks.versions import Versions
from playlog.specs import CATALOG_SCHEMA, SPECS

UTC = dt.timezone.utc
DAY = 86_400_000
T0 = 1772409600000  # 2026-03-02 00:00 UTC


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"playlog-{name}-")


def codes(spark):
    # A padded code, as the real lookup has one.
    return spark.createDataFrame([("CA", "California"), ("NY ", "New York"), ("TX", "Texas")],
                                 "stateCode string, stateName string")


def auth_bronze(spark, rows):
    schema = SPECS["auth"].schema.add("arrived_at", "timestamp").add("landing_date", "date")
    full = []
    for ts, state, level, success, arrived in rows:
        full.append((ts, 1, level, 0, "City", "01234", state, "agent", 1.0, 2.0, 7, "L", "F", "F", 5,
                     success, at(arrived), at(arrived).date()))
    return spark.createDataFrame(full, schema)


def test_state_name_trims_lookup_and_keeps_unmatched(spark):
    ev = spark.createDataFrame([("CA",), ("NY",), ("ZZ",), (None,), ("ca",)], "state string")
    got = {tuple(r) for r in add_state_name(ev, codes(spark)).collect()}
    assert got == {("CA", "California"), ("NY", "New York"), ("ZZ", None), (None, None), ("ca", None)}


def test_song_join_exact_fanout_and_null(spark):
    plays = spark.createDataFrame(
        [("A", "x", 1), ("A", "y", 2), ("a", "x", 3), (None, "x", 4), ("B", "z", 5)],
        "artist string, song string, fact int")
    cat = spark.createDataFrame(
        [(2000, 1, 0.5, -3.0, 0.1, 120.0, "A", "S1", "x"), (2000, 1, 0.5, -3.0, 0.1, 120.0, "A", "S2", "x"),
         (1999, 2, 0.5, -3.0, None, 100.0, "A", "S3", "y")],
        "year int, key int, key_confidence double, loudness double, song_hotttnesss double, tempo double, "
        "artist_name string, song_id string, title string")
    out = join_songs(plays, cat)
    assert "artist" not in out.columns and "song" not in out.columns
    assert sorted((r.fact, r.song_id) for r in out.collect()) == [(1, "S1"), (1, "S2"), (2, "S3")]


def test_silver_append_twice_doubles_and_empty_writes_nothing(spark):
    root = os.path.join(fresh("silver"), "auth")
    b = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10), (None, "NY", "paid", False, T0 + 20)])
    silver.run_silver(spark, "auth", b, codes(spark), root, mode=APPEND)
    silver.run_silver(spark, "auth", b, codes(spark), root, mode=APPEND)
    assert silver.read_silver(spark, root, "auth").count() == 4
    empty_root = os.path.join(fresh("silver-empty"), "auth")
    assert not silver.run_silver(spark, "auth", b.limit(0), codes(spark), empty_root, mode=APPEND)
    assert not path_exists(spark, empty_root)


def test_silver_rerun_replaces_only_its_landing_day(spark):
    root = os.path.join(fresh("silver-rerun"), "auth")
    # Two rows of event day 1, the second landing a day late.
    b = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10), (T0 + 6, "TX", "free", True, T0 + DAY + 10)])
    day1, day2 = str(at(T0).date()), str(at(T0 + DAY).date())
    silver.run_silver(spark, "auth", b, codes(spark), root, landing_dates=[day1])
    silver.run_silver(spark, "auth", b, codes(spark), root, landing_dates=[day2])
    silver.run_silver(spark, "auth", b, codes(spark), root, landing_dates=[day1])
    rows = silver.read_silver(spark, root, "auth").collect()
    assert len(rows) == 2 and {r.date_id for r in rows} == {day1}


def test_silver_rerun_drops_event_days_that_its_batch_no_longer_has(spark):
    root = os.path.join(fresh("silver-corrected"), "auth")
    day1, day2 = str(at(T0).date()), str(at(T0 + DAY).date())
    other = (T0 + 9, "TX", "free", True, T0 + DAY + 10)  # same event day, landed a day later
    first = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10), (T0 - DAY, "CA", "free", True, T0 + 10), other])
    silver.run_silver(spark, "auth", first, codes(spark), root)
    corrected = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10)])
    silver.run_silver(spark, "auth", corrected, codes(spark), root)
    stored = lambda: sorted((r.ts, r.landing_date) for r in silver.read_silver(spark, root, "auth").collect())
    assert stored() == [(T0 + 5, day1), (T0 + 9, day2)]
    silver.run_silver(spark, "auth", corrected.limit(0), codes(spark), root, landing_dates=[day1])
    assert stored() == [(T0 + 9, day2)]


def test_refresh_rerun_leaves_no_stale_gold_or_rollup(spark):
    lake = refresh.Lake(fresh("lake-stale"))
    day = str(at(T0).date())
    schemas = {k: SPECS[k].schema.add("arrived_at", "timestamp").add("landing_date", "date") for k in SPECS}
    bronze = {k: spark.createDataFrame([], s) for k, s in schemas.items()}
    play = {"ts": T0 + 5, "artist": "A", "song": "S", "arrived_at": at(T0 + 9), "landing_date": at(T0).date()}
    plays = dict(bronze, listen=spark.createDataFrame([play], schemas["listen"]))
    songs = spark.createDataFrame([{"artist_name": "A", "title": "S"}], CATALOG_SCHEMA)
    summary = lambda: [tuple(r) for r in refresh.refresh_summary(spark, lake).collect()]
    refresh.refresh(spark, lake, plays, codes(spark), songs, [day])
    assert summary() == [("listen", day, 1, 1, 1)]
    refresh.refresh(spark, lake, plays, codes(spark), songs.limit(0), [day])  # the song left the catalog
    assert summary() == [("listen", day, 1, 0, 0)]
    refresh.refresh(spark, lake, plays, codes(spark), songs, [day])
    refresh.refresh(spark, lake, bronze, codes(spark), songs, [day])  # the landing day turned out empty
    assert summary() == []


def test_refresh_rerun_changes_nothing_and_late_row_raises_its_day(spark):
    lake = refresh.Lake(fresh("lake"))
    d1, d2 = str(at(T0).date()), str(at(T0 + DAY).date())
    auth = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10), (T0 + 3_600_000, "CA", "free", True, T0 + 20),
                               (None, "NY", "paid", False, T0 + 30)])
    empty = {k: spark.createDataFrame([], SPECS[k].schema.add("arrived_at", "timestamp").add("landing_date", "date"))
             for k in ("listen", "page_view", "status")}
    songs = spark.createDataFrame([], CATALOG_SCHEMA)
    bronze = dict(empty, auth=auth)
    refresh.refresh(spark, lake, bronze, codes(spark), songs, [d1])
    first = sorted(tuple(r) for r in refresh.refresh_summary(spark, lake).collect())
    refresh.refresh(spark, lake, bronze, codes(spark), songs, [d1])
    assert sorted(tuple(r) for r in refresh.refresh_summary(spark, lake).collect()) == first
    assert ("auth", d1, 2, 2, 2) in first
    late = auth.unionByName(auth_bronze(spark, [(T0 + 7, "CA", "free", True, T0 + DAY + 5)]))
    refresh.refresh(spark, lake, dict(empty, auth=late), codes(spark), songs, [d2])
    after = sorted(tuple(r) for r in refresh.refresh_summary(spark, lake).collect())
    assert ("auth", d1, 3, 2, 3) in after


def test_rollup_slice_over_appended_batches_equals_one_aggregation(spark):
    b = auth_bronze(spark, [(T0 + 5, "CA", "free", True, T0 + 10), (T0 + 6, "CA", "free", True, T0 + DAY),
                            (T0 + 3_600_000, "CA", None, False, T0 + 10), (None, "CA", "free", True, T0)])
    s = silver.silver_frame(b, codes(spark), "auth")
    root = os.path.join(fresh("rollup"), "auth")
    for day in sorted({r[0] for r in s.select(F.col("landing_date").cast("string")).collect()}):
        rollups.write_rollup(hourly_rollup(s.where(F.col("landing_date") == day), SPECS["auth"]), root)
    stored = rollups.read_rollup(spark, root, "auth")
    assert stored.count() == 3  # one key is stored twice
    sliced = slice_rollup(stored, group_by=["level"], grain="day")
    direct = slice_rollup(hourly_rollup(s, SPECS["auth"]), group_by=["level"], grain="day")
    assert sorted(map(tuple, sliced.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    rollups.merge_stored_rollup(spark, root, "auth")
    once = sorted(map(tuple, rollups.read_rollup(spark, root, "auth").collect()), key=str)
    rollups.merge_stored_rollup(spark, root, "auth")
    assert sorted(map(tuple, rollups.read_rollup(spark, root, "auth").collect()), key=str) == once
    assert len(once) == 2


def test_rollup_casts_success_and_counts_null_groups(spark):
    b = auth_bronze(spark, [(T0 + 5, None, None, True, T0 + 10), (T0 + 6, None, None, True, T0 + 10),
                            (T0 + 7, "CA", "free", None, T0 + 10)])
    r = hourly_rollup(silver.silver_frame(b, codes(spark), "auth"), SPECS["auth"])
    got = sorted(((x.success, x["count"]) for x in r.collect()), key=str)
    assert got == [("true", 2), (None, 1)]


def test_compaction_keeps_rows_and_reduces_files(spark):
    lake = Versions(spark, fresh("compact"))
    schema = silver.silver_schema("auth", with_landing_date=False)
    b = auth_bronze(spark, [(T0 + i, "CA", "free", True, T0 + i) for i in range(20)] + [(None, "CA", "free", True, T0)])
    for _ in range(5):
        with lake.change() as change:
            change.write("auth", silver.silver_frame(b, codes(spark), "auth").drop("landing_date"), ["date_id"], append=True)
    rows = lambda version: sorted(map(tuple, version.read("auth", schema).collect()), key=str)
    before = lake.latest()
    assert compact_partitions(lake, "auth", schema) == {"date_id=2026-03-02": 1, "date_id=__HIVE_DEFAULT_PARTITION__": 1}
    after = lake.latest()
    assert rows(after) == rows(before) and len(rows(after)) == 105
    assert {n for n, _ in partition_files(after, "auth").values()} == {1}
    assert compact_partitions(lake, "auth", schema) == {} and lake.latest().number == after.number


def test_profile_upsert_order_does_not_matter(spark, sf01):
    pv = spark.read.parquet(f"{sf01}/page_view_events.parquet")
    a, b = pv.where(F.col("ts") % 2 == 0), pv.where(F.col("ts") % 2 == 1)
    r1, r2 = fresh("p1"), fresh("p2")
    profiles.upsert_profiles(spark, a, r1)
    profiles.upsert_profiles(spark, b, r1)
    profiles.upsert_profiles(spark, b, r2)
    profiles.upsert_profiles(spark, a, r2)
    one = sorted(map(tuple, profiles.read_profiles(spark, r1).collect()), key=str)
    two = sorted(map(tuple, profiles.read_profiles(spark, r2).collect()), key=str)
    assert one == two
    assert_same_rows(profiles.read_profiles(spark, r1), duck_for(sf01), profiles.LATEST_USER_PROFILE_SQL)


def test_level_history_alternates_and_merges(spark, sf01, duck):
    out = subscriptions.user_level_history(spark, sf01)
    assert_same_rows(out, duck, subscriptions.USER_LEVEL_HISTORY_SQL, ["userId", "level", "valid_from", "valid_to"])


def test_profiles_are_folded_after_many_upserts(spark, monkeypatch):
    monkeypatch.setattr(profiles, "FOLD_AFTER", 2)
    root = fresh("folded")
    schema = SPECS["page_view"].schema.add("arrived_at", "timestamp")
    for i, level in enumerate(["free", "paid", "free", "paid"]):
        views = [{"userId": 1, "ts": T0 - i, "level": level}, {"userId": i, "ts": T0, "level": "free"}, {"ts": T0}]
        profiles.upsert_profiles(spark, spark.createDataFrame(views, schema), root)
    assert len(Versions(spark, root).latest().folders(profiles.PROFILES)) == 2
    got = sorted((r.userId, r.last_seen_ts, r.level) for r in profiles.read_profiles(spark, root).collect())
    assert got == [(u, T0, "free") for u in range(4)]


def test_states_of_one_day_leave_the_files_of_other_days_alone(spark):
    root = fresh("states")

    def store(*rows):
        events = spark.createDataFrame(rows, "userId long, ts long, state string")
        subscriptions.store_states(spark, subscriptions.observed_states(events, F.col("state")), root)
        return Versions(spark, root).latest()

    first = store((1, T0, "free"), (1, T0 + 9, "free"), (1, T0 + DAY, "free"), (2, T0 + DAY, "paid"),
                  (None, T0, "free"), (3, None, "free"), (3, T0, "trial"), (3, T0, None))
    # A late row splits a run of equal states on the first day.
    second = store((1, T0 + 5, "paid"), (1, T0 + 5, "paid"))
    later = lambda version: version.folders("changes", lambda day: day != "date_id=2026-03-02")
    assert later(second) == later(first) and len(later(first)) == 1
    periods = lambda v: sorted(map(tuple, subscriptions.level_periods(subscriptions.read_changes(v)).collect()), key=str)
    want = [(1, "free", T0, T0 + 5), (1, "free", T0 + 9, None), (1, "paid", T0 + 5, T0 + 9), (2, "paid", T0 + DAY, None)]
    assert periods(second) == want
    assert periods(store((1, T0 + 5, "paid"))) == want
    balance = subscriptions.daily_balance(subscriptions.read_changes(store((1, T0 + 2 * DAY, "cancelled")))).collect()
    assert sorted(map(tuple, balance)) == [
        ("2026-03-02", 1, 0, 1, 0, 0, 0), ("2026-03-03", 1, 1, 1, 0, 0, 0), ("2026-03-04", 0, 1, 0, 1, 0, 0)]


def test_latest_profile_matches_reference(spark, sf01, duck):
    assert_same_rows(profiles.latest_user_profile(spark, sf01), duck, profiles.LATEST_USER_PROFILE_SQL)


def test_reconciliation_raises_on_mismatch(spark, sf01, monkeypatch):
    from playlog.plans import quality as q
    real = q.read_silver
    monkeypatch.setattr(q, "read_silver", lambda s, root, kind: real(s, root, kind).limit(3))
    with pytest.raises(RuntimeError):
        q.silver_row_reconciliation(spark, sf01)


def test_daily_refresh_matches_reference_sql(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same_rows(refresh.daily_refresh(spark, small), duck_for(small), refresh.DAILY_REFRESH_SQL,
                     ["kind", "date_id", "silver_rows", "rollup_rows", "rollup_count"])


def test_rollup_slice_filters_and_grains(spark):
    # Made-up rollup rows: three hours over two weeks, two levels, one NULL level.
    week = 7 * DAY
    rows = [(T0, "free", "CA", 2), (T0 + 3_600_000, "paid", "CA", 3), (T0 + week + 5 * 3_600_000, "free", None, 4),
            (T0 + week + 5 * 3_600_000, None, "CA", 1)]
    r = spark.createDataFrame(rows, "hour long, level string, state string, count long")
    by_week = sorted(map(tuple, slice_rollup(r, group_by=["level"], grain="week").collect()), key=str)
    assert (T0, "free", 2) in by_week and (T0 + week, "free", 4) in by_week and (T0 + week, None, 1) in by_week
    month = slice_rollup(r, grain="month").collect()
    assert [(x.hour, x["count"]) for x in month] == [(1772323200000, 10)]  # 2026-03-01 00:00 UTC
    ranged = slice_rollup(r, grain="all", start_ms=T0 + 1, end_ms=T0 + week + 5 * 3_600_000).collect()
    assert ranged[0]["count"] == 3
    only_null = slice_rollup(r, grain="all", where={"level": None}).collect()
    assert only_null[0]["count"] == 1
    some = slice_rollup(r, group_by=["state"], grain="all", where={"level": ["free", "paid"]}).collect()
    assert sorted(((x.state, x["count"]) for x in some), key=str) == [("CA", 5), (None, 4)]
