"""Single pipeline steps against their reference SQL, and the readers' edge cases."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from playlog.functions.time import date_id, date_id_in_zone
from playlog.operators.rollup import typed_dimensions
from playlog.plans import steps
from playlog.sources.bronze import parse_lines, read_bronze_json
from playlog.sources.lookups import read_state_codes_csv, state_lookup
from playlog.specs import SPECS

CASES = [
    (steps.join_state_name, steps.JOIN_STATE_NAME_SQL),
    (steps.join_listen_songs, steps.JOIN_LISTEN_SONGS_SQL),
    (steps.project_auth, steps.PROJECT_AUTH_SQL),
    (steps.project_listen, steps.PROJECT_LISTEN_SQL),
    (steps.project_page_view, steps.PROJECT_PAGE_VIEW_SQL),
    (steps.project_status, steps.PROJECT_STATUS_SQL),
    (steps.project_song_dim, steps.PROJECT_SONG_DIM_SQL),
    (steps.project_typed_dimensions, steps.PROJECT_TYPED_DIMENSIONS_SQL),
    (steps.derive_date_id, steps.DERIVE_DATE_ID_SQL),
    (steps.derive_event_time, steps.DERIVE_EVENT_TIME_SQL),
    (steps.derive_time_buckets, steps.DERIVE_TIME_BUCKETS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference_sql(spark, duck, sf01, fn, sql):
    assert_same_rows(fn(spark, sf01), duck, sql)


def test_identifiers_are_gone_from_projections(spark, sf01):
    for fn in (steps.project_auth, steps.project_listen, steps.project_status):
        assert not set(fn(spark, sf01).columns) & set(SPECS["auth"].dropped)
    assert not {"artist", "song", "duration"} & set(steps.project_page_view(spark, sf01).columns)


def test_bronze_json_reader_edge_cases(spark):
    folder = tempfile.mkdtemp(prefix="playlog-json-")
    # Made-up bronze lines: a good one, a quoted number, a cut-off record and an extra field.
    with open(os.path.join(folder, "listen_event.json"), "w", encoding="utf-8") as f:
        f.write('{"artist": "A", "song": "x", "ts": 1704153599999, "sessionId": 3, "tag": "grp-a"}\n')
        f.write('{"artist": "B", "ts": "1704153600000"}\n')
        f.write('{"artist": "C", "ts": 17041\n')
    rows = read_bronze_json(spark, folder, "listen").collect()
    assert len(rows) == 3
    by_artist = {r.artist: r for r in rows}
    assert by_artist["A"].ts == 1704153599999 and by_artist["A"].sessionId == 3 and by_artist["A"].song == "x"
    assert "tag" not in rows[0].asDict()
    assert by_artist["B"].song is None
    assert sum(1 for r in rows if all(v is None for v in r.asDict().values())) == 1


def test_parse_lines_gives_null_fields_for_non_objects(spark):
    # Made-up raw lines.
    df = spark.createDataFrame([('{"ts": 5, "level": "paid"}',), ("[1]",), ("",)], "line string")
    got = [(r.ts, r.level) for r in parse_lines(df, "status").collect()]
    assert got[0] == (5, "paid") and got[1] == (None, None) and got[2] == (None, None)


def test_csv_lookup_keeps_padding_and_lookup_trims_it(spark):
    folder = tempfile.mkdtemp(prefix="playlog-csv-")
    with open(os.path.join(folder, "state_codes.csv"), "w", encoding="utf-8") as f:
        f.write("stateCode,stateName\nCA,California\nDC ,District\n")
    codes = read_state_codes_csv(spark, folder)
    assert sorted(r.stateCode for r in codes.collect()) == ["CA", "DC "]
    assert sorted(r.stateCode for r in state_lookup(codes).collect()) == ["CA", "DC"]


def test_date_id_edges_in_any_session_zone(spark):
    df = spark.createDataFrame([(1704153599999,), (1704153600000,), (None,)], "ts long")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(date_id("ts")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == ["2024-01-01", "2024-01-02", None]
    shifted = [r[0] for r in df.select(date_id_in_zone("ts", "America/New_York")).collect()]
    assert shifted[:2] == ["2024-01-01", "2024-01-01"]


def test_typed_dimensions_coerce_and_fill_absent_columns(spark):
    df = spark.createDataFrame([(True, "C", 2000)], "success boolean, key string, year int")
    auth = df.select(*typed_dimensions(df, SPECS["auth"])).first()
    assert auth.success == "true" and auth.level is None
    listen = df.select(*typed_dimensions(df, SPECS["listen"])).first()
    assert listen.key is None and listen.year == 2000.0


def test_event_days_change_at_midnight_utc(spark):
    midnight = 1772409600000  # 2026-03-02 00:00 UTC
    df = spark.createDataFrame([(midnight - 1,), (midnight,), (midnight + 86_399_999,), (-1,)], "ts long")
    assert [r[0] for r in df.select(date_id(F.col("ts"))).collect()] == ["2026-03-01", "2026-03-02", "2026-03-02", "1969-12-31"]


def test_time_functions_agree_with_python_for_random_times(spark):
    import datetime as dt

    import numpy as np

    from playlog.functions.time import hour_start, landing_date, timestamp_millis_of

    rng = np.random.default_rng(7)
    values = [int(x) for x in rng.integers(-5_000_000_000_000, 5_000_000_000_000, 2000)] + [0, -1, 86_399_999]
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    got = df.select("ts", date_id("ts").alias("d"), hour_start("ts").alias("h"),
                    F.timestamp_millis("ts").alias("t")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for r in got:
        when = epoch + dt.timedelta(milliseconds=r.ts)
        assert r.d == when.date().isoformat()
        assert r.h == r.ts - r.ts % 3_600_000
    stamps = df.select(F.timestamp_millis("ts").alias("t")).select(
        landing_date("t").alias("d"), timestamp_millis_of("t").alias("ms"), F.col("t")).collect()
    for r, v in zip(stamps, values):
        assert r.ms == v and str(r.d) == (epoch + dt.timedelta(milliseconds=v)).date().isoformat()


def test_only_strict_json_objects_count(spark):
    """Compares with Python's parser; the damaged lines are made up."""
    import json

    from playlog.functions.jsonlines import is_json_object

    lines = ['{"ts": 1}', '{"ts": 1}{"ts": 2}', '{"ts":1}}', "{'ts': 1}", '{"a": "x\ty"}', '{"a": "it\'s \\"q\\" \\u00e9"}', "[1]", "{}", '{\t"a": [1, {"b": null}]}', '{"a": 1', ""]

    def strict(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.ok for r in df.select("line", is_json_object(df.line).alias("ok")).collect()} == {x: strict(x) for x in lines}


def test_fingerprint_sees_microseconds(spark):
    from playlog.streaming.stateful import fingerprint

    df = spark.sql("SELECT timestamp'2026-03-02 00:00:00.000001' AS t UNION ALL SELECT timestamp'2026-03-02 00:00:00.000999'")
    assert df.select(fingerprint(df)).distinct().count() == 2
