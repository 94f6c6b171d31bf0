"""From collected log lines to silver and on to a rollup.  All log lines are made up."""

import json
import tempfile

import pytest

from playlog.operators.rollup import hourly_rollup
from playlog.plans import silver
from playlog.specs import SPECS

T0 = 1772409600000  # 2026-03-02 00:00 UTC


def land(spark, root, kind, day, lines):
    """Bronze files as the ingest stream writes them."""
    rows = [(json.dumps({"line_id": k, "arrived_at": f"{day}T01:00:00.000Z", "line": line}), kind, day) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "value string, kind string, landing_date string").write.mode("append").partitionBy(
        "kind", "landing_date").text(root)


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame([("CA", "California")], "stateCode string, stateName string")


def test_fields_are_read_value_by_value(spark, codes):
    root = tempfile.mkdtemp(prefix="playlog-bronze-")
    lines = [
        '{"ts": %d, "level": "free", "state": "CA", "userId": 5, "status": 200, "page": "Home"}' % T0,
        '{"ts": "%d", "status": 200.0, "level": 7, "city": true, "page": "\\u00e9 \\":5,\\" x ", "registration": 12}' % T0,
        ' {"TS": 1, "ts": 99999999999999999999, "status": 3000000000, "level": 1.50, "page": null, "debug": {"a": 1}}\t',
        '{"ts": %d, "registration": 1e3, "level": false}' % (T0 + 1),
        "{}",
    ]
    land(spark, root, "page_view", "2026-03-02", lines)
    out = tempfile.mkdtemp(prefix="playlog-silver-") + "/pv"
    assert silver.run_silver_from_bronze(spark, root, "page_view", codes, out, ["2026-03-02"])
    got = sorted(
        ((r.ts, r.status, r.level, r.city, r.page, r.registration, r.stateName, r.date_id)
         for r in silver.read_silver(spark, out, "page_view").collect()), key=str)
    assert got == sorted([
        (T0, 200, "free", None, "Home", None, "California", "2026-03-02"),
        (None, None, "7", "true", "é \":5,\" x ", 12, None, None),
        (None, None, "1.50", None, None, None, None, None),
        (T0 + 1, None, "false", None, None, None, None, "2026-03-02"),
        (None,) * 8,
    ], key=str)


def test_rerun_replaces_its_landing_day_only(spark, codes):
    root, out = tempfile.mkdtemp(prefix="playlog-bronze-"), tempfile.mkdtemp(prefix="playlog-silver-") + "/auth"
    line = lambda ts, ok="true": '{"ts": %d, "level": "free", "state": "CA", "success": %s}' % (ts, ok)
    land(spark, root, "auth", "2026-03-02", [line(T0), line(T0)])
    land(spark, root, "auth", "2026-03-03", [line(T0 + 5, "1"), line(T0 + 86_400_000, "false")])
    for day in ("2026-03-02", "2026-03-03", "2026-03-02"):
        silver.run_silver_from_bronze(spark, root, "auth", codes, out, [day])
    assert not silver.run_silver_from_bronze(spark, root, "auth", codes, out, ["2026-03-09"])
    rollup = hourly_rollup(silver.read_silver(spark, out, "auth"), SPECS["auth"])
    got = {(r.hour, r.success): r["count"] for r in rollup.collect()}
    assert got == {(T0, "true"): 2, (T0, None): 1, (T0 + 86_400_000, "false"): 1}
    with pytest.raises(ValueError):
        silver.run_silver_from_bronze(spark, root, "heartbeat", codes, out)
