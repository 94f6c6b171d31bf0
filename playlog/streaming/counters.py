"""Live counters: plays per minute, the hourly page-view rollup, and late-row routing.

The counters are streaming aggregations in ``update`` mode without a
watermark: a row counts in its own window however late it arrives.  Their
state holds one number per window key (per minute, per hour and page and
level), which grows with time covered, not with data volume.  Each
micro-batch's changed keys, carrying their full current counts, are upserted
into the stored table, rewriting only the days they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.time import DAY_MS, MINUTE_MS, date_id, floor_to, hour_start, landing_date
from playlog.operators.rollup import hourly_rollup, with_storage_day
from playlog.plans.rollups import rollup_schema
from playlog.plans.silver import silver_frame
from playlog.sinks.batches import upsert_rows, write_batch
from playlog.sinks.lake import read_partitioned
from playlog.sources.bronze import bronze_from_table
from playlog.specs import spec_for
from playlog.streaming.runner import start

MINUTE_SCHEMA = T.StructType([
    T.StructField("minute", T.LongType()), T.StructField("plays", T.LongType()), T.StructField("day", T.StringType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.LongType()), T.StructField("page", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("day", T.StringType()),
])

# An event day closes this long after its end; rows arriving later are late.
DAY_CLOSE_GRACE_MS = 10 * MINUTE_MS


def plays_per_minute(plays: DataFrame) -> DataFrame:
    """Plays per one-minute event-time window (streaming or batch)."""
    return (plays.where(F.col("ts").isNotNull()).groupBy(floor_to("ts", MINUTE_MS).alias("minute"))
            .agg(F.count(F.lit(1)).alias("plays")))


def start_plays_per_minute(plays: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("day", date_id("minute"))
        upsert_rows(batch.sparkSession, changed, table, MINUTE_SCHEMA, ["minute"], "day")

    counts = plays_per_minute(plays)
    return start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger=trigger)


def read_minute_table(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table, MINUTE_SCHEMA).drop("day")


def hourly_page_rollup(page_views: DataFrame) -> DataFrame:
    """Page views per (UTC hour, page, level); rows without a time are ignored."""
    return (page_views.where(F.col("ts").isNotNull())
            .groupBy(hour_start("ts").alias("hour"), "page", "level").agg(F.count(F.lit(1)).alias("count")))


def start_hourly_rollup(page_views: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("day", date_id("hour"))
        upsert_rows(batch.sparkSession, changed, table, HOURLY_SCHEMA, ["hour", "page", "level"], "day")

    counts = hourly_page_rollup(page_views)
    return start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger=trigger)


def read_hourly_table(spark: SparkSession, table: str) -> DataFrame:
    return read_partitioned(spark, table, HOURLY_SCHEMA).drop("day")


def start_rollup(events: DataFrame, kind: str, codes: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly rollup of a kind current from its event stream (not for plays, whose rollup counts joined ones).

    Each micro-batch upserts the groups it changed, with their full counts, by hour and
    all dimensions; NULL is a value like any other.  A replayed batch stores the same counts.
    """
    spec = spec_for(kind)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch.sparkSession, with_storage_day(batch), table, rollup_schema(kind),
                    ["hour", *spec.rollup_dimensions], "day")

    counts = hourly_rollup(silver_frame(bronze_from_table(events, kind), codes, kind), spec)
    return start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger=trigger)


def is_late(ts="ts", arrived_at="arrived_at") -> F.Column:
    """A row is late when it arrives at or after its event day's close."""
    close_ms = floor_to(F.col(ts), DAY_MS) + F.lit(DAY_MS + DAY_CLOSE_GRACE_MS)
    arrived_ms = F.unix_micros(F.col(arrived_at)) / F.lit(1000)
    return F.col(ts).isNotNull() & (arrived_ms >= close_ms)


def start_late_row_router(plays: DataFrame, main_table: str, side_table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Send on-time plays to the main table and late ones to the side table.

    Both writes of a micro-batch land in that batch's own partitions, so a
    replayed batch replaces them instead of duplicating rows.
    """
    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_late", is_late()).withColumn("date_id", date_id("ts")).persist()
        write_batch(tagged.where(~F.col("_late")).drop("_late"), main_table, batch_id, ["date_id"])
        side = tagged.where(F.col("_late")).drop("_late").withColumn(
            "landing_date", landing_date("arrived_at").cast("string"))
        write_batch(side, side_table, batch_id, ["date_id"])
        tagged.unpersist()

    return start(plays.writeStream.foreachBatch(route), checkpoint, trigger=trigger)


def late_rows_by_day(spark: SparkSession, side_table: str, schema: T.StructType) -> DataFrame:
    """Late plays per event day and landing day, from the side table."""
    s = T.StructType(schema.fields + [T.StructField("landing_date", T.StringType()),
                                      T.StructField("date_id", T.StringType()), T.StructField("batch_id", T.LongType())])
    side = read_partitioned(spark, side_table, s)
    return side.groupBy("date_id", "landing_date").agg(F.count(F.lit(1)).alias("late_rows"))

