"""Silver, gold and rollup jobs against their reference statements, plus their laws."""

import pytest
from pyspark.sql import functions as F
from playlog.plans import  gold, rollups, silver


def test_silver_keeps_every_row(spark, sf01):
    for kind, table in [("auth", "auth_events"), ("listen", "listen_events"),
                        ("page_view", "page_view_events"), ("status", "status_change_events")]:
        n = spark.read.parquet(f"{sf01}/{table}.parquet").count()
        assert silver.silver_from_warehouse(spark, sf01, kind).count() == n


def test_rollup_counts_sum_to_rows_with_time(spark, sf01):
    out = rollups.rollup_page_view_hourly(spark, sf01)
    n = spark.read.parquet(f"{sf01}/page_view_events.parquet").where("ts IS NOT NULL").count()
    assert out.agg(F.sum("count")).first()[0] == n


def test_minimum_slice_figures(spark, sf01):
    out = rollups.plays_by_state_level(spark, sf01)
    total = out.agg(F.sum("plays")).first()[0]
    assert total == gold.gold_from_warehouse(spark, sf01).where("ts IS NOT NULL").count()
