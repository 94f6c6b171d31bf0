"""Continuous silver and gold for plays.

Each arriving play goes through the same transforms as the batch jobs; the
region lookup and the catalog are static tables joined to the stream
(broadcast after a size check).  Output goes to a file sink partitioned by
``date_id``, whose commit log gives exactly-once output across restarts.
Readers of the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog.plans.gold import gold_frame, gold_schema
from playlog.plans.silver import silver_frame, silver_schema
from playlog.sources.bronze import bronze_from_table
from playlog.specs import GOLD_COLUMNS, LISTEN
from playlog.streaming.runner import start


def silver_play_stream(plays: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver rows of a stream of typed play events."""
    return silver_frame(bronze_from_table(plays, "listen"), codes, "listen").select(*LISTEN.silver_columns)


def start_silver_stream(plays: DataFrame, codes: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append silver plays to the silver table as they arrive."""
    out = silver_play_stream(plays, codes)
    return start(out.writeStream.format("parquet").partitionBy("date_id").outputMode("append"), checkpoint, sink,
                 trigger)


def read_silver_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(silver_schema("listen", with_landing_date=False)).parquet(sink)


def start_gold_stream(plays: DataFrame, codes: DataFrame, catalog: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Join each arriving play to the catalog and append the joined rows to gold."""
    out = gold_frame(silver_play_stream(plays, codes), catalog)
    return start(out.writeStream.format("parquet").partitionBy("date_id").outputMode("append"), checkpoint, sink,
                 trigger)


def read_gold_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(gold_schema()).parquet(sink).select(*GOLD_COLUMNS)
