"""Collecting event logs as a stream into bronze.

The collector writes log files whose lines are framed as
``<line_id> TAB <arrival time, epoch microseconds> TAB <raw line>``: each raw
line keeps its arrival stamp and a unique id.  The stream reads new files as
they appear (Spark picks up whole new files, so logs are rotated and closed
before they are picked up), keeps lines of the four event logs whose text is a
JSON object, and writes them as bronze envelopes partitioned by kind and
arrival (landing) day.  The file sink's commit log and the stream checkpoint
make a restart resume exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.jsonlines import file_name, is_json_object, kind_of_file, trimmed
from playlog.functions.time import landing_date
from playlog.sources.bronze import ENVELOPE_SCHEMA
from playlog.streaming.runner import MAX_FILE_AGE, start


def frame_line(line_id, arrived_at, line) -> F.Column:
    """The framed text of one collected line."""
    micros = F.unix_micros(F.col(arrived_at) if isinstance(arrived_at, str) else arrived_at)
    return F.concat_ws("\t", F.col(line_id).cast("string"), micros.cast("string"), F.col(line))


def log_line_stream(spark: SparkSession, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream framed lines of log files matching `glob`, with the file they came from."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(glob)
    return raw.select("value", F.col("_metadata.file_path").alias("file_path"))


def parse_framed(lines: DataFrame) -> DataFrame:
    """Split framed lines into line_id, arrived_at and the untouched raw line."""
    parts = F.split(F.col("value"), "\t", 3)
    return lines.select(
        parts[0].cast("long").alias("line_id"),
        F.timestamp_micros(parts[1].cast("long")).alias("arrived_at"),
        parts[2].alias("line"),
        file_name("file_path").alias("file"),
    )


def bronze_lines(framed: DataFrame) -> DataFrame:
    """Lines that can become events, with their kind and landing day."""
    kind = kind_of_file("file")
    keep = kind.isNotNull() & is_json_object(trimmed("line"))
    return framed.where(keep).select("line_id", "arrived_at", "line", kind.alias("kind"),
                                     landing_date("arrived_at").alias("landing_date"))


def start_ingest(spark: SparkSession, glob: str, bronze_root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Run the collection stream from log files into bronze."""
    out = bronze_lines(parse_framed(log_line_stream(spark, glob, max_files_per_trigger)))
    writer = out.writeStream.format("json").partitionBy("kind", "landing_date").outputMode("append")
    return start(writer, checkpoint, bronze_root, trigger)


def read_bronze_lines(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed bronze envelopes: line_id, kind, landing_date and the raw line."""
    schema = T.StructType(ENVELOPE_SCHEMA.fields + [
        T.StructField("kind", T.StringType()), T.StructField("landing_date", T.DateType())])
    return spark.read.schema(schema).json(bronze_root).select("line_id", "kind", "landing_date", "line")
