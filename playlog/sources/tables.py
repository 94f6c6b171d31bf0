"""Reading the warehouse folder: one Parquet dataset per table, named after it.

A warehouse folder holds ``<table>.parquet`` datasets such as
``listen_events.parquet`` or ``songs.parquet``.  Callers select the columns
they need right after the read so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = ("auth_events", "listen_events", "page_view_events", "status_change_events")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table of a warehouse folder, optionally projecting `columns`."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def listen_events(spark, root, columns=None):
    return read_table(spark, root, "listen_events", columns)


def page_view_events(spark, root, columns=None):
    return read_table(spark, root, "page_view_events", columns)


def auth_events(spark, root, columns=None):
    return read_table(spark, root, "auth_events", columns)


def status_change_events(spark, root, columns=None):
    return read_table(spark, root, "status_change_events", columns)


def songs(spark, root, columns=None):
    return read_table(spark, root, "songs", columns)


def state_codes(spark, root):
    return read_table(spark, root, "state_codes")


def event_lines(spark, root, columns=None):
    return read_table(spark, root, "event_lines", columns)
