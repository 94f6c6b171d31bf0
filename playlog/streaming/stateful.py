"""Stateful stream jobs whose state is a table: first-arrival dedupe, failed-login
alerts and listening sessions.

These rules must hold however late a row arrives, so a watermark (which
drops late rows) cannot bound their state.  Each micro-batch is instead
handled as a static DataFrame in ``foreachBatch``: it is checked and merged
against stored state read only for the event days (or user buckets) the
batch touches, which keeps the work per batch proportional to the batch.
Writes go to the batch's own partitions, so a replayed batch replaces its
first attempt and reads only the state of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.time import date_id, floor_to
from playlog.session import cut_lineage, maybe_broadcast
from playlog.sinks.batches import BATCH_COL, partition_values, write_batch
from playlog.sinks.lake import REPLACE, list_dirs, read_partitioned, read_partitions, write_partitioned
from playlog.streaming.runner import start

PAGE_VIEW_IDENTITY = ("sessionId", "itemInSession", "page", "ts")
ALERT_WINDOW_MS = 10 * 60_000
ALERT_THRESHOLD = 3
SESSION_GAP_MS = 30 * 60_000
SESSION_BUCKETS = 64


def fingerprint(df: DataFrame, columns=None) -> F.Column:
    """A content hash of whole rows: equal rows (NULLs included) give equal values."""
    cols = columns or df.columns
    exact = [F.unix_micros(c).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType) else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def _earlier_batches(spark: SparkSession, root: str, schema: T.StructType, days, batch_id: int) -> DataFrame:
    stored = read_partitions(spark, root, schema, "date_id", days)
    return stored.where(F.col(BATCH_COL) < F.lit(int(batch_id)))


# First-arrival dedupe ---------------------------------------------------------

def start_first_arrival_dedupe(page_views: DataFrame, table: str, checkpoint: str,
                               identity=PAGE_VIEW_IDENTITY, trigger: dict | None = None) -> StreamingQuery:
    """Pass on the first arrival of each event identity; drop later ones, however late.

    Within a batch the row with the smallest ``arrived_at`` of an identity
    wins; across batches an identity already stored is dropped.  Stored rows
    are partitioned by event day, and a replay has the same ``ts`` as the
    original, so only the batch's event days are read.

    Only identities are shuffled to find those that occur again.  All other rows
    are written from where they were read.
    """
    keys = list(identity)
    schema = T.StructType(page_views.schema.fields + [
        T.StructField("date_id", T.StringType()), T.StructField(BATCH_COL, T.LongType())])

    def dedupe(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("date_id", date_id("ts"))
        days = partition_values(rows, "date_id")
        if not days:
            return
        seen = _earlier_batches(batch.sparkSession, table, schema, days, batch_id)
        met = rows.select(*keys, F.lit(0).alias("_seen")).unionByName(seen.select(*keys, F.lit(1).alias("_seen")))
        again = met.groupBy(*[F.col(k).alias(f"_r_{k}") for k in keys]).agg(
            F.max("_seen").alias("_seen"), F.count(F.lit(1)).alias("_n"))
        again = maybe_broadcast(cut_lineage(again.where(F.col("_n") > 1).drop("_n")))
        same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
        w = Window.partitionBy(*keys).orderBy(F.col("arrived_at").asc())
        first = (rows.join(again.where(F.col("_seen") == 0), same, "left_semi")
                 .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))
        write_batch(rows.join(again, same, "left_anti").unionByName(first), table, batch_id, ["date_id"],
                    skip_empty=False, rebalance=False)

    return start(page_views.writeStream.foreachBatch(dedupe), checkpoint, trigger=trigger)


def read_deduped(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("date_id", T.StringType()),
                                         T.StructField(BATCH_COL, T.LongType())])
    return read_partitioned(spark, table, full).select(*schema.fieldNames())


# Failed-login alerts ----------------------------------------------------------

FAILED_SCHEMA = T.StructType([
    T.StructField("fp", T.StringType()), T.StructField("userId", T.LongType()),
    T.StructField("window_start", T.LongType()), T.StructField("date_id", T.StringType()),
    T.StructField(BATCH_COL, T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("window_start", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField(BATCH_COL, T.LongType()),
])


def start_failed_login_alerts(auth: DataFrame, root: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Alert once per (user, ten-minute window) when its distinct failed logins reach three.

    Distinct failed rows are stored by event day with a content fingerprint,
    which drops replayed rows; counts per touched window are then taken over
    the stored rows, and windows crossing the threshold in this batch are
    appended to the alert log.
    """
    failed_root, alert_root = f"{root}/failed", f"{root}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        failed = batch.where((F.col("success") == F.lit(False)) & F.col("userId").isNotNull() & F.col("ts").isNotNull())
        rows = failed.select(fingerprint(failed).alias("fp"), "userId",
                             floor_to("ts", ALERT_WINDOW_MS).alias("window_start"),
                             date_id(floor_to("ts", ALERT_WINDOW_MS)).alias("date_id")).distinct().persist()
        days = partition_values(rows, "date_id")
        earlier = _earlier_batches(spark, failed_root, FAILED_SCHEMA, days, batch_id)
        new = rows.join(earlier.select("fp"), "fp", "left_anti").persist()
        write_batch(new, failed_root, batch_id, ["date_id"])
        touched = new.select("userId", "window_start", "date_id").distinct()
        before = (earlier.join(touched, ["userId", "window_start", "date_id"], "left_semi")
                  .groupBy("userId", "window_start").agg(F.count(F.lit(1)).alias("_before")))
        added = new.groupBy("userId", "window_start").agg(F.count(F.lit(1)).alias("_added"))
        crossed = (added.join(before, ["userId", "window_start"], "left")
                   .select("userId", "window_start",
                           (F.coalesce("_before", F.lit(0)) + F.col("_added")).alias("failures"),
                           F.coalesce("_before", F.lit(0)).alias("_before"))
                   .where((F.col("failures") >= ALERT_THRESHOLD) & (F.col("_before") < ALERT_THRESHOLD))
                   .drop("_before"))
        write_batch(crossed, alert_root, batch_id)
        rows.unpersist()
        new.unpersist()

    return start(auth.writeStream.foreachBatch(process), checkpoint, trigger=trigger)


def alert_windows(spark: SparkSession, root: str) -> DataFrame:
    """Current failure counts of every window that has alerted."""
    failed = read_partitioned(spark, f"{root}/failed", FAILED_SCHEMA)
    counts = failed.groupBy("userId", "window_start").agg(F.count(F.lit(1)).alias("failures"))
    return counts.where(F.col("failures") >= ALERT_THRESHOLD)


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as emitted: one row per window, at the failure count that triggered it."""
    return read_partitioned(spark, f"{root}/alerts", ALERT_SCHEMA)


# Listening sessions -----------------------------------------------------------

PLAY_POINT_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("ts", T.LongType()), T.StructField("arrived", T.LongType()),
    T.StructField("content", T.LongType()), T.StructField("date_id", T.StringType()), T.StructField(BATCH_COL, T.LongType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("session_start", T.LongType()),
    T.StructField("session_end", T.LongType()), T.StructField("plays", T.LongType()),
    T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType()),
])


def merge_intervals(intervals: DataFrame, gap_ms: int = SESSION_GAP_MS, keys=("userId",)) -> DataFrame:
    """Merge intervals (start, end, plays) of the same `keys` that are less than `gap_ms` apart.

    Classic gaps and islands: ordered by start, an interval opens a new
    session when it starts `gap_ms` or more after the largest end so far.
    Merging is associative, so intervals can first be merged in smaller
    groups (per user and day) and the results merged again per user.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = intervals.withColumn("_new", (prev_end.isNull() | (F.col("session_start") - prev_end >= gap_ms)).cast("int"))
    grouped = opened.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_g").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("plays").cast("long").alias("plays")).drop("_g")


def _play_points(plays: DataFrame) -> DataFrame:
    """What sessions need of each play: user, time and event day, with what tells repeated rows.

    Rows of one user and time are equal when their arrival and the hash of all their values
    are.  The hash passes over NULLs, so it also takes in where they are.
    """
    values = [F.col(c) for c in plays.columns]
    return plays.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        "userId", "ts", F.coalesce(F.unix_micros("arrived_at"), F.lit(0)).alias("arrived"),
        F.xxhash64(*values, *[v.isNull() for v in values]).alias("content"), date_id("ts").alias("date_id"))


def _session_bucket(col="userId") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SESSION_BUCKETS)).cast("int")


def _current_sessions(spark: SparkSession, root: str, buckets, before_version: int) -> DataFrame:
    """Latest stored version below `before_version` of each given bucket, read in one scan."""
    paths = []
    for b in buckets:
        folder = f"{root}/bucket={b}"
        versions = [int(d.split("=", 1)[1]) for d in list_dirs(spark, folder)]
        versions = [v for v in versions if v < before_version]
        if versions:
            paths.append(f"{folder}/version={max(versions)}")
    if not paths:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).option("basePath", root).parquet(*paths)


def start_session_windows(plays: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's listening sessions (30-minute gap) up to date as plays arrive.

    New distinct plays are merged with the stored sessions of their users;
    sessions are stored per user bucket as versions keyed by batch id, so a
    replayed batch rebuilds its version from the previous one and never counts
    a play twice.

    Equal rows have the same ``arrived_at``, so a batch is compared only with
    stored plays that arrived when its own did.
    """
    points_root, sessions_root = f"{root}/plays", f"{root}/sessions"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = _play_points(batch)
        days = points.groupBy("date_id").agg(F.min("arrived").alias("first"), F.max("arrived").alias("last")).collect()
        if not days:
            return
        same = ["userId", "date_id", "ts", "arrived", "content"]
        earlier = _earlier_batches(spark, points_root, PLAY_POINT_SCHEMA, [d["date_id"] for d in days], batch_id)
        earlier = earlier.where(F.col("arrived").between(min(d["first"] for d in days), max(d["last"] for d in days)))
        # Plays are shuffled once: repeated rows and sessions of a day both lie within a user's day.
        distinct = points.repartition("userId", "date_id").distinct()
        new = distinct.join(maybe_broadcast(earlier.select(*same)), same, "left_anti").persist()
        write_batch(new, points_root, batch_id, ["date_id"])
        buckets = partition_values(new.select(_session_bucket().alias("b")), "b")
        if buckets:
            stored = _current_sessions(spark, sessions_root, buckets, batch_id).drop("bucket", "version")
            played = new.select("userId", "date_id", F.col("ts").alias("session_start"),
                                F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("plays"))
            # A very active user's plays are first merged per day, so no task holds all of them.
            daily = merge_intervals(played, keys=("userId", "date_id")).drop("date_id")
            out = merge_intervals(stored.unionByName(daily)).withColumn("bucket", _session_bucket())
            # The versions that are read stay; this batch writes its own.
            write_partitioned(out.withColumn("version", F.lit(int(batch_id)).cast("long")), sessions_root,
                              ["bucket", "version"], mode=REPLACE, skip_empty=False)
        new.unpersist()

    return start(plays.writeStream.foreachBatch(process), checkpoint, trigger=trigger)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current sessions: the latest version of every bucket."""
    sessions_root = f"{root}/sessions"
    buckets = [int(d.split("=", 1)[1]) for d in list_dirs(spark, sessions_root)]
    cur = _current_sessions(spark, sessions_root, buckets, 1 << 62)
    return cur.select("userId", "session_start", "session_end", "plays")
