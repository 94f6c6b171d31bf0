"""Physical plans: broadcasts, pruned scans, partition filters, no Python in the hot path."""

import tempfile

from pyspark.sql import functions as F

from playlog.plans import gold, silver
from playlog.sinks.lake import APPEND


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_join_is_broadcast_and_scan_is_pruned(spark, sf01):
    plan = plan_of(gold.gold_from_warehouse(spark, sf01))
    assert "BroadcastHashJoin" in plan
    scans = [ln for ln in plan.split("\n") if "FileScan parquet" in ln and "listen_events" in ln]
    assert scans and all("userId" not in ln and "lastName" not in ln and "sessionId" not in ln for ln in scans)


def test_no_python_evaluation_in_silver_and_gold(spark, sf01):
    for df in (silver.silver_from_warehouse(spark, sf01, "page_view"), gold.gold_from_warehouse(spark, sf01)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_filter_prunes_silver_partitions(spark, sf01):
    root = tempfile.mkdtemp(prefix="playlog-plan-") + "/listen"
    silver.write_silver(silver.silver_from_warehouse(spark, sf01, "listen"), root, mode=APPEND)
    df = silver.read_silver(spark, root, "listen").where(F.col("date_id") == "2026-03-05")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(date_id" in plan and "2026-03-05" in plan
    assert df.count() == silver.silver_from_warehouse(spark, sf01, "listen").where("date_id = '2026-03-05'").count()


def test_catalog_join_without_broadcast_gives_the_same_rows(spark, sf01):
    from playlog.operators.enrich import join_songs
    from playlog.sources import tables

    plays = silver.silver_from_warehouse(spark, sf01, "listen").drop("landing_date")
    songs = tables.songs(spark, sf01)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = join_songs(plays, songs, broadcast_max_rows=0)
        plan = plan_of(shuffled)
        a = sorted(map(tuple, shuffled.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    b = sorted(map(tuple, join_songs(plays, songs).collect()), key=str)
    assert a == b
