"""Approximate answers in bounded memory, and reproducible samples.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a
  fixed-size register array per group, mergeable across tasks, depending
  only on the set of values.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  whose rank error is at most 1 / accuracy.
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at
  most k counters per Arrow batch, summaries are merged by summing and
  subtracting the (k+1)-th largest count, so every estimate undercounts by
  at most N / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.time import date_id
from playlog.operators.stats import scalar
from playlog.plans.sessions import session_table
from playlog.session import cut_lineage
from playlog.sources import tables

# Relative standard deviation of the distinct-count sketch: 5% is five deviations away.
DISTINCT_RSD = 0.01
# Rank error 1 / 10,000 of the quantile sketch.
QUANTILE_ACCURACY = 10_000
# Counters kept per Misra-Gries summary: estimates are within N / 2001 of the truth.
HEAVY_HITTER_COUNTERS = 2_000


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per event day, from a small fixed sketch per day."""
    plays = tables.listen_events(spark, root, ["userId", "ts"]).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy(date_id("ts").alias("date_id")).agg(
        F.approx_count_distinct("userId", DISTINCT_RSD).cast("double").alias("listeners_est"))


APPROX_DAILY_LISTENERS_EXACT_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR) AS date_id,
       count(DISTINCT userId) AS listeners
FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""


def approx_distinct_songs_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (artist, song) pairs played per region code as logged."""
    plays = tables.listen_events(spark, root, ["state", "artist", "song"]).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull())
    return plays.groupBy("state").agg(
        F.approx_count_distinct(F.struct("artist", "song"), DISTINCT_RSD).cast("double").alias("songs_est"))


APPROX_DISTINCT_SONGS_BY_STATE_EXACT_SQL = """
SELECT state, count(DISTINCT (artist, song)) AS songs FROM listen_events
WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1"""


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile session length in minutes per first level."""
    s = session_table(tables.page_view_events(spark, root)).select(F.col("first_level").alias("level"), "minutes")
    q = s.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return q.select("level", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def sample_plays_by_level(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample of plays: each row kept with probability `fraction`.

    Every row is kept independently, so each level (NULL included) is sampled
    at the same rate; the same seed over the same files gives the same sample.
    """
    plays = tables.listen_events(spark, root)
    # A row's place in its file doesn't depend on how the scan is split into tasks.
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return plays.where(F.pmod(place, F.lit(1 << 30)) < fraction * (1 << 30))


def _misra_gries_batches(k: int):
    def summarize(batches):
        summary = None
        for pdf in batches:
            counts = pdf.groupby(["artist", "song"], sort=False, dropna=True).size()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if summary is not None and len(summary):
            out = summary.reset_index(name="count")
            yield out.astype({"count": "int64"})

    return summarize


def heavy_hitters(pairs: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Misra-Gries estimates of the most frequent (artist, song) pairs.

    One pass over the data: each task folds its Arrow batches into one summary
    of at most k counters.  The task summaries are summed by a distributed
    aggregation and pruned once more by the (k+1)-th largest total, which is
    found with a bounded top-(k+1) selection.
    """
    partial = pairs.mapInPandas(_misra_gries_batches(k), "artist string, song string, count long")
    # Kept, so that finding the cut and applying it don't read the data twice.
    summed = cut_lineage(partial.groupBy("artist", "song").agg(F.sum("count").alias("count")))
    kth = summed.orderBy(F.col("count").desc()).limit(k + 1)
    cut = scalar(kth.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))))
    return summed.select("artist", "song", (F.col("count") - F.lit(cut)).alias("est")).where(F.col("est") > 0)


def approx_top_songs(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The `top` most played (artist, song) pairs with approximate play counts."""
    pairs = tables.listen_events(spark, root, ["artist", "song"]).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull())
    est = heavy_hitters(pairs)
    best = est.orderBy(F.col("est").desc(), "artist", "song").limit(top)
    w = Window.orderBy(F.col("est").desc(), "artist", "song")
    return best.select(F.row_number().over(w).alias("rank"), "artist", "song", F.col("est").cast("double").alias("est_plays"))


TOP_SONGS_EXACT_SQL = """
SELECT artist, song, count(*) AS plays FROM listen_events
WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
