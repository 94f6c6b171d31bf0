"""Raw-line validation, quarantine, schema drift, lateness and lookup audits."""

import pytest

from row_checks import assert_same_rows
from playlog.functions.jsonlines import file_name, has_integer_ts, is_json_non_object, is_json_object, trimmed
from playlog.plans import quality

CASES = [
    (quality.validate_event_lines, quality.VALIDATE_EVENT_LINES_SQL,
     ["file", "landing_date", "lines", "objects", "malformed", "no_ts"]),
    (quality.quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL, ["line_id", "path", "reason"]),
    (quality.undeclared_fields_report, quality.UNDECLARED_FIELDS_REPORT_SQL, ["kind", "field", "lines"]),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL, ["kind", "date_id", "rows", "late_rows", "max_delay_hours"]),
    (quality.unmatched_state_codes, quality.UNMATCHED_STATE_CODES_SQL, ["state", "rows", "loose_match"]),
    (quality.dedupe_events, quality.DEDUPE_EVENTS_SQL, None),
    (quality.silver_row_reconciliation, quality.SILVER_ROW_RECONCILIATION_SQL,
     ["kind", "landing_date", "bronze_rows", "silver_rows", "ok"]),
]


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_query_matches_reference_sql(spark, duck, sf01, fn, sql, columns):
    assert_same_rows(fn(spark, sf01), duck, sql, columns)


def test_line_classification_edge_cases(spark):
    # Lines made up for the test: valid objects, malformed and non-object JSON.
    lines = [
        ('{"ts": 1772411431061}', True, True, False),
        ('  {"ts": 5}  ', True, True, False),
        ('{"ts": "1772411431061"}', True, False, False),
        ('{"ts": 1.5}', True, False, False),
        ('{"a": 1}', True, False, False),
        ('{"ts": 1, "ts": 2}', True, True, False),
        ('{"ts": 17724', False, False, False),
        ('{"ts": 1} trailing', False, False, False),
        ('[1, 2]', False, False, True),
        ('null', False, False, True),
        ('"text"', False, False, True),
        ('', False, False, False),
    ]
    df = spark.createDataFrame([(x,) for x, *_ in lines], "line string").select(trimmed("line").alias("t"))
    got = df.select(is_json_object("t"), has_integer_ts("t") & is_json_object("t"), is_json_non_object("t")).collect()
    for (line, obj, ts_ok, non_obj), row in zip(lines, got):
        assert (bool(row[0]), bool(row[1]), bool(row[2])) == (obj, ts_ok, non_obj), line


def test_file_name_is_last_path_segment(spark):
    df = spark.createDataFrame([("/var/spool/x/host-01/listen_events",)], "p string")
    assert df.select(file_name("p")).first()[0] == "listen_events"


def test_quarantine_routes_every_line_once(spark, sf01):
    import tempfile
    from playlog.sources.bronze import read_bronze_envelopes
    work = tempfile.mkdtemp(prefix="playlog-quarantine-")
    lines = spark.read.parquet(f"{sf01}/event_lines.parquet")
    quality.run_quarantine(spark, lines, f"{work}/q", f"{work}/b")
    quality.run_quarantine(spark, lines, f"{work}/q", f"{work}/b")
    bad = spark.read.parquet(f"{work}/q").count()
    good = sum(read_bronze_envelopes(spark, f"{work}/b", k).count() for k in ("auth", "listen", "page_view", "status"))
    assert bad + good == lines.count()
