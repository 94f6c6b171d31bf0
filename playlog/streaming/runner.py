"""Starting, draining and feeding Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so stopping and
restarting resumes exactly where it stopped.  Jobs default to an
``availableNow`` trigger (process everything that is there, in micro-batches,
then stop), which is what a scheduled catch-up run wants; pass a
``processingTime`` trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# File sources skip files more than a week older than the newest one seen
# unless told otherwise; collected logs can be replayed from any age.
MAX_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Stream the files of a folder, oldest first, as they appear."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def start(writer: DataStreamWriter, checkpoint: str, path: str | None = None, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a streaming write with its checkpoint and trigger."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w.start(path) if path is not None else w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
