"""Silver: one landing day of bronze events to day-partitioned Parquet.

For every kind the job is the same chain: declared bronze fields, region name
from the lookup, identifiers removed, event day added.  It neither filters nor
deduplicates, so the output has exactly one row per bronze row.

Storage.  ``append`` mode partitions by ``date_id`` and simply adds rows.
``replace`` (rerun-safe) mode partitions by ``date_id`` and then
``landing_date`` and uses dynamic partition overwrite: rerunning a landing day
replaces all of that landing day's folders, also those of event days it no longer
has, while late rows that landed on another day are never erased.  A backfill over many landing days is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.sqltext import silver_sql
from playlog.operators.enrich import add_date_id, add_state_name, drop_columns
from playlog.session import new_work_dir
from playlog.sinks.lake import (
    APPEND,
    REPLACE,
    list_dirs,
    partition_dir,
    path_exists,
    read_partitioned,
    read_partitions,
    write_partitioned,
)
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table, read_bronze_envelopes
from playlog.specs import KIND_TO_TABLE, KINDS, spec_for


def silver_frame(bronze: DataFrame, codes: DataFrame, kind: str, zone: str | None = None) -> DataFrame:
    """Silver rows of `kind` for bronze rows (declared fields, maybe ``landing_date``)."""
    spec = spec_for(kind)
    df = add_state_name(bronze, codes)
    df = drop_columns(df, spec.dropped)
    df = add_date_id(df, zone=zone)
    extra = ["landing_date"] if "landing_date" in bronze.columns else []
    return df.select(*spec.silver_columns, *extra)


def silver_schema(kind: str, with_landing_date: bool = True) -> T.StructType:
    spec = spec_for(kind)
    types = dict(spec.fields)
    types.update(stateName=T.StringType(), date_id=T.StringType())
    fields = [T.StructField(c, types[c]) for c in spec.silver_columns]
    if with_landing_date:
        fields.append(T.StructField("landing_date", T.StringType()))
    return T.StructType(fields)


def landed_folders(spark: SparkSession, root: str, landing_dates) -> list[str]:
    """The stored folders, relative to `root`, of rows that landed on the given days."""
    landed = [partition_dir("landing_date", d) for d in landing_dates]
    found = [f"{day}/{name}" for day in list_dirs(spark, root) for name in landed]
    return [f for f in found if path_exists(spark, f"{root}/{f}")]


def write_silver(df: DataFrame, root: str, mode: str = REPLACE, skip_empty: bool = True, replaces=()) -> bool:
    """Store silver rows; see the module notes for the two modes."""
    if mode == REPLACE:
        df = df.withColumn("landing_date", F.col("landing_date").cast("string"))
        return write_partitioned(df, root, ["date_id", "landing_date"], mode=REPLACE, skip_empty=skip_empty,
                                 replaces=replaces)
    return write_partitioned(df.drop("landing_date"), root, ["date_id"], mode=APPEND, skip_empty=skip_empty)


def read_silver(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The stored silver table of `kind`, with ``landing_date`` when recorded."""
    return read_partitioned(spark, root, silver_schema(kind))


def read_silver_days(spark: SparkSession, root: str, kind: str, date_ids) -> DataFrame:
    """Stored silver rows of some event days only (only those folders are listed)."""
    return read_partitions(spark, root, silver_schema(kind), "date_id", date_ids)


def run_silver(spark: SparkSession, kind: str, bronze: DataFrame, codes: DataFrame, root: str,
               landing_dates=None, mode: str = REPLACE, skip_empty: bool = True) -> bool:
    """Run the silver job for the given landing days (all of them when None).

    An empty landing day writes nothing; a caller that already knows the batch
    has rows can pass ``skip_empty=False`` to save the check.  In ``replace`` mode
    nothing that an earlier run stored for these landing days stays visible.
    """
    if landing_dates is not None:
        bronze = bronze.where(F.col("landing_date").isin([str(d) for d in landing_dates]))
    replaces = []
    if mode == REPLACE and path_exists(spark, root):
        if landing_dates is None:
            landing_dates = [r[0] for r in bronze.select(F.col("landing_date").cast("string")).distinct().collect()]
        replaces = landed_folders(spark, root, landing_dates)
    return write_silver(silver_frame(bronze, codes, kind), root, mode=mode, skip_empty=skip_empty, replaces=replaces)


def run_silver_from_bronze(spark: SparkSession, bronze_root: str, kind: str, codes: DataFrame, root: str,
                           landing_dates=None) -> bool:
    """Take collected log lines of one kind to its silver table, one silver row per bronze line.

    Only the folders of the given landing days are read (all when None).  A rerun replaces
    what those landing days stored before and nothing else; an unknown kind is refused.
    """
    bronze = read_bronze_envelopes(spark, bronze_root, spec_for(kind).kind, landing_dates)
    return run_silver(spark, kind, bronze, codes, root, landing_dates)


# Columns of all kinds together, in the order in which the kinds first have them.
ALL_KINDS_COLUMNS = (
    "kind", "artist", "song", "duration", "ts", "page", "auth", "method", "status", "level", "city", "state",
    "userAgent", "gender", "registration", "success", "stateName", "date_id",
)


def read_silver_kinds(spark: SparkSession, root_of) -> DataFrame:
    """The stored silver rows of every kind in one table; `root_of(kind)` is a kind's folder."""
    out = None
    for kind in KINDS:
        rows = read_silver(spark, root_of(kind), kind).drop("landing_date").withColumn("kind", F.lit(kind))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*ALL_KINDS_COLUMNS)


def silver_from_warehouse(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Silver rows computed directly from a warehouse folder's typed event table."""
    bronze = bronze_from_table(tables.read_table(spark, root, KIND_TO_TABLE[spec_for(kind).kind]), kind)
    return silver_frame(bronze, tables.state_codes(spark, root), kind)


def _silver_query(spark: SparkSession, root: str, kind: str) -> DataFrame:
    out = new_work_dir(spark, f"silver-{kind}")
    bronze = bronze_from_table(tables.read_table(spark, root, KIND_TO_TABLE[kind]), kind)
    run_silver(spark, kind, bronze, tables.state_codes(spark, root), out, mode=REPLACE)
    return read_silver(spark, out, kind).select(*spec_for(kind).silver_columns)


def silver_auth(spark: SparkSession, root: str) -> DataFrame:
    """Silver login attempts of every landing day, written and read back."""
    return _silver_query(spark, root, "auth")


def silver_listen(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays of every landing day, written and read back."""
    return _silver_query(spark, root, "listen")


def silver_page_view(spark: SparkSession, root: str) -> DataFrame:
    """Silver page views of every landing day, written and read back."""
    return _silver_query(spark, root, "page_view")


def silver_status(spark: SparkSession, root: str) -> DataFrame:
    """Silver subscription changes of every landing day, written and read back."""
    return _silver_query(spark, root, "status")


SILVER_AUTH_SQL = silver_sql("auth_events", list(spec_for("auth").silver_columns))
SILVER_LISTEN_SQL = silver_sql("listen_events", list(spec_for("listen").silver_columns))
SILVER_PAGE_VIEW_SQL = silver_sql("page_view_events", list(spec_for("page_view").silver_columns))
SILVER_STATUS_SQL = silver_sql("status_change_events", list(spec_for("status").silver_columns))
