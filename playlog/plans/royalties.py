"""Subscription money split among artists, by all plays together and by each listener's own plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.operators.enrich import resolve_songs
from playlog.session import cut_lineage
from playlog.sources import tables


def royalty_shares(user_artists: DataFrame) -> DataFrame:
    """Shares per artist from one row per (userId, artist_id) with `plays`; a null artist is one of its own.

    `pooled_share` is the artist's part of all plays.  `listener_share` is the mean of its
    part of each listener's plays, so that heavy listeners don't decide where the money of others goes.
    """
    users = user_artists.groupBy("userId").agg(F.sum("plays").alias("_all"))
    listeners, plays = users.agg(F.count(F.lit(1)), F.sum("_all")).first()
    # A listener has a row per artist at most, so no task holds many rows of one.
    every = F.sum("plays").over(Window.partitionBy("userId"))
    parts = user_artists.where(F.col("userId").isNotNull()).withColumn("_all", every).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.sum(F.col("plays") / F.col("_all")).alias("_parts"))
    return parts.select("artist_id", "plays", "listeners", (F.col("plays") / F.lit(plays)).alias("pooled_share"),
                        (F.col("_parts") / F.lit(listeners)).alias("listener_share"))


def artist_royalty_shares(spark: SparkSession, root: str) -> DataFrame:
    """Royalty shares of all artists whose songs were played; repeated log rows count once."""
    plays = tables.listen_events(spark, root).where(F.col("userId").isNotNull()).distinct()
    songs = tables.songs(spark, root)
    artist = F.min("artist_id").over(Window.partitionBy("song_id"))
    songs = songs.where(F.col("song_id").isNotNull()).withColumn("artist_id", artist)
    credited = resolve_songs(plays.select("userId", "artist", "song"), songs, also=["artist_id"])
    return royalty_shares(cut_lineage(credited.groupBy("userId", "artist_id").agg(F.count(F.lit(1)).alias("plays"))))


ARTIST_ROYALTY_SHARES_SQL = """
WITH e AS (SELECT artist_name, title, min(song_id) AS id FROM songs GROUP BY ALL),
l AS (SELECT lower(trim(artist_name, chr(32) || chr(9) || chr(10) || chr(13))) AS a,
             lower(trim(title, chr(32) || chr(9) || chr(10) || chr(13))) AS t, min(song_id) AS id FROM songs GROUP BY ALL),
r AS (SELECT song_id, min(artist_id) AS artist_id FROM songs GROUP BY song_id),
p AS (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL),
c AS (SELECT p.userId, r.artist_id FROM p
      LEFT JOIN e ON p.artist = e.artist_name AND p.song = e.title
      LEFT JOIN l ON lower(trim(p.artist, chr(32) || chr(9) || chr(10) || chr(13))) = l.a
                 AND lower(trim(p.song, chr(32) || chr(9) || chr(10) || chr(13))) = l.t
      LEFT JOIN r ON r.song_id = coalesce(e.id, l.id)),
u AS (SELECT userId, count(*) AS n FROM c GROUP BY userId)
SELECT artist_id, count(*) AS plays, count(DISTINCT c.userId) AS listeners, count(*) / (SELECT count(*) FROM c) AS pooled,
       sum(1 / u.n) / (SELECT count(*) FROM u) AS by_listener
FROM c JOIN u ON u.userId = c.userId GROUP BY artist_id"""
