"""Gold: silver plays joined to the song catalog, stored by event day.

Each play is joined to every catalog row with the same artist and title, so a
play of a song listed twice counts twice and an unknown song is dropped.
Plays with no event day (NULL ``ts``) never reach gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.sqltext import GOLD_LISTEN
from playlog.operators.enrich import join_songs
from playlog.plans.silver import read_silver, read_silver_days, run_silver, silver_from_warehouse
from playlog.session import new_work_dir, run_concurrently
from playlog.sinks.lake import (
    NULL_PARTITION,
    REPLACE,
    list_dirs,
    partition_dir,
    read_partitioned,
    read_partitions,
    write_partitioned,
)
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table
from playlog.specs import CATALOG_SCHEMA, GOLD_COLUMNS, LISTEN


def gold_schema() -> T.StructType:
    types = dict(LISTEN.fields)
    types.update({f.name: f.dataType for f in CATALOG_SCHEMA.fields})
    types.update(stateName=T.StringType(), date_id=T.StringType())
    return T.StructType([T.StructField(c, types[c]) for c in GOLD_COLUMNS])


def gold_frame(silver_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gold rows for silver plays: only plays with an event day, joined to the catalog."""
    plays = silver_plays.where(F.col("date_id").isNotNull())
    if "landing_date" in plays.columns:
        plays = plays.drop("landing_date")
    return join_songs(plays, catalog).select(*GOLD_COLUMNS)


def run_gold(spark: SparkSession, silver_root: str, catalog: DataFrame, gold_root: str,
             date_ids=None, mode: str = REPLACE) -> bool:
    """Rebuild gold for the given event days (all when None) from stored silver.

    The day filter is on the silver partition column, so only those days'
    folders are read.  In ``replace`` mode each day replaces the stored one, also
    when none of its plays is left after the join.
    """
    if date_ids is None:
        silver = read_silver(spark, silver_root, "listen")
        stored = list_dirs(spark, gold_root)
    else:
        silver = read_silver_days(spark, silver_root, "listen", date_ids)
        stored = [partition_dir("date_id", d) for d in date_ids]
    replaces = stored if mode == REPLACE else []
    return write_partitioned(gold_frame(silver, catalog), gold_root, ["date_id"], mode=mode, replaces=replaces)


def read_gold(spark: SparkSession, root: str, date_ids=None) -> DataFrame:
    """The stored gold table, or only some of its event days."""
    if date_ids is None:
        return read_partitioned(spark, root, gold_schema()).select(*GOLD_COLUMNS)
    return read_partitions(spark, root, gold_schema(), "date_id", date_ids).select(*GOLD_COLUMNS)


def gold_from_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows computed directly from a warehouse folder, without storing silver."""
    return gold_frame(silver_from_warehouse(spark, root, "listen"), tables.songs(spark, root))


def gold_listen(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays stored by day, then joined into the gold table by one job a day, several days side by side."""
    silver_root = new_work_dir(spark, "silver-listen")
    gold_root = new_work_dir(spark, "gold-listen")
    bronze = bronze_from_table(tables.listen_events(spark, root), "listen")
    run_silver(spark, "listen", bronze, tables.state_codes(spark, root), silver_root)
    catalog = tables.songs(spark, root)
    days = [d.removeprefix("date_id=") for d in list_dirs(spark, silver_root) if not d.endswith(NULL_PARTITION)]
    run_concurrently(lambda day: run_gold(spark, silver_root, catalog, gold_root, date_ids=[day]), days)
    return read_gold(spark, gold_root)


GOLD_LISTEN_SQL = "SELECT * FROM " + GOLD_LISTEN
