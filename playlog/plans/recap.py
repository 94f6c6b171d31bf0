"""Personal recaps: what each listener played, their favourite artist and their longest run of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.time import epoch_day
from playlog.session import cut_lineage
from playlog.sources import tables


def favourite_artists(user_artists: DataFrame) -> DataFrame:
    """`top_artist`, `top_artist_plays` and `fan_rank` per user, from (userId, artist, plays).

    Ranks come from how many users have each number of plays of an artist, so the
    listeners of a hit artist are counted, never sorted in one task.
    """
    best = user_artists.groupBy("userId").agg(F.min(F.struct((-F.col("plays")).alias("less"), "artist")).alias("best"))
    best = best.select("userId", F.col("best.artist").alias("artist"), (-F.col("best.less")).alias("plays"))
    more_plays = Window.partitionBy("artist").orderBy(F.col("plays").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = user_artists.groupBy("artist", "plays").agg(F.count(F.lit(1)).alias("users")).select(
        "artist", "plays", (F.coalesce(F.sum("users").over(more_plays), F.lit(0)) + 1).alias("fan_rank"))
    return best.join(ranks, ["artist", "plays"]).select(
        "userId", F.col("artist").alias("top_artist"), F.col("plays").alias("top_artist_plays"), "fan_rank")


def longest_streaks(user_days: DataFrame) -> DataFrame:
    """The largest number of consecutive days per user, from distinct (userId, day)."""
    place = F.row_number().over(Window.partitionBy("userId").orderBy("day"))
    streaks = user_days.withColumn("start", F.col("day") - place).groupBy("userId", "start").agg(
        F.count(F.lit(1)).alias("days"))
    return streaks.groupBy("userId").agg(F.max("days").cast("int").alias("longest_streak"))


def listener_recap(spark: SparkSession, root: str) -> DataFrame:
    """One recap for every listener; repeated log rows count once."""
    plays = tables.listen_events(spark, root).where(F.col("userId").isNotNull()).distinct()
    cells = cut_lineage(plays.groupBy("userId", "artist", "song", epoch_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds")))
    totals = cells.groupBy("userId").agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    with_artist = cells.where(F.col("artist").isNotNull())
    songs = with_artist.where(F.col("song").isNotNull()).select("userId", "artist", "song").distinct()
    favourites = favourite_artists(with_artist.groupBy("userId", "artist").agg(F.sum("plays").alias("plays")))
    streaks = longest_streaks(cells.where(F.col("day").isNotNull()).select("userId", "day").distinct())
    recap = totals.join(songs.groupBy("userId").agg(F.count(F.lit(1)).alias("songs")), "userId", "left")
    recap = recap.join(favourites, "userId", "left").join(streaks, "userId", "left")
    return recap.fillna(0, ["songs", "longest_streak"]).select(
        "userId", "plays", "seconds", "songs", "top_artist", "top_artist_plays", "fan_rank", "longest_streak")


LISTENER_RECAP_SQL = """
WITH l AS (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL),
t AS (SELECT userId, count(*) AS plays, sum(duration) AS seconds,
             count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS songs FROM l GROUP BY 1),
n AS (SELECT userId, artist, count(*) AS n FROM l WHERE artist IS NOT NULL GROUP BY userId, artist),
a AS (SELECT *, rank() OVER (PARTITION BY artist ORDER BY n DESC) AS fan_rank FROM n),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY userId ORDER BY n DESC, artist) = 1),
d AS (SELECT DISTINCT userId, CAST(floor(ts / 86400000) AS BIGINT) AS day FROM l WHERE ts IS NOT NULL),
g AS (SELECT userId, day - row_number() OVER (PARTITION BY userId ORDER BY day) AS start FROM d),
s AS (SELECT userId, max(n) AS longest FROM (SELECT userId, count(*) AS n FROM g GROUP BY userId, start) GROUP BY userId)
SELECT t.userId, plays, seconds, songs, f.artist, f.n, fan_rank, coalesce(longest, 0)
FROM t LEFT JOIN f ON f.userId = t.userId LEFT JOIN s ON s.userId = t.userId"""
