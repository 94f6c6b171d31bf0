"""Catalog coverage and chart reports built on silver and gold plays.

The catalog side is always aggregated to its join keys first and, being a
lookup that does not grow with event volume, broadcast after a size check.
Top-k rankings rank already aggregated groups, whose number per partition key
is bounded by the catalog size, not by the number of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.sqltext import GOLD_LISTEN, SILVER_LISTEN
from playlog.functions.time import date_id, epoch_day
from playlog.operators.stats import share_of_total
from playlog.plans.gold import gold_from_warehouse
from playlog.plans.silver import silver_from_warehouse
from playlog.session import maybe_broadcast
from playlog.sources import tables


def catalog_match_profile(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays per event day by how many catalog rows they match exactly."""
    plays = silver_from_warehouse(spark, root, "listen").where(F.col("date_id").isNotNull())
    keys = (tables.songs(spark, root, ["artist_name", "title"])
            .where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
            .groupBy("artist_name", "title").agg(F.count(F.lit(1)).alias("_m")))
    keys = maybe_broadcast(keys)
    joined = plays.join(keys, (plays["artist"] == keys["artist_name"]) & (plays["song"] == keys["title"]), "left")
    return (joined.select("date_id", F.coalesce(F.col("_m"), F.lit(0)).cast("int").alias("matches"))
            .groupBy("date_id", "matches").agg(F.count(F.lit(1)).alias("plays")))


CATALOG_MATCH_PROFILE_SQL = f"""
WITH k AS (SELECT artist_name, title, count(*) AS m FROM songs
           WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
SELECT p.date_id, CAST(coalesce(k.m, 0) AS INTEGER) AS matches, count(*) AS plays
FROM {SILVER_LISTEN} p LEFT JOIN k ON p.artist = k.artist_name AND p.song = k.title
WHERE p.date_id IS NOT NULL GROUP BY ALL"""


def _loose(c):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Played (artist, song) pairs missing from the catalog, and whether a looser spelling matches."""
    plays = tables.listen_events(spark, root, ["artist", "song"]).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull())
    pairs = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    catalog = tables.songs(spark, root, ["artist_name", "title"])
    exact = maybe_broadcast(catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()).distinct())
    unmatched = pairs.join(exact, (pairs["artist"] == exact["artist_name"]) & (pairs["song"] == exact["title"]), "left_anti")
    loose = maybe_broadcast(catalog.select(_loose("artist_name").alias("_a"), _loose("title").alias("_t"))
                            .where(F.col("_a").isNotNull() & F.col("_t").isNotNull()).distinct()
                            .withColumn("_hit", F.lit(True)))
    out = unmatched.join(loose, (_loose("artist") == loose["_a"]) & (_loose("song") == loose["_t"]), "left")
    return out.select("artist", "song", "plays", F.coalesce("_hit", F.lit(False)).alias("loose_match"))


UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT artist, song, count(*) AS plays FROM listen_events
           WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM songs c WHERE c.artist_name = p.artist AND c.title = p.song)),
l AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\\s+|\\s+$', '', 'g')) AS a,
                      lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS t FROM songs)
SELECT artist, song, plays, EXISTS (
  SELECT 1 FROM l WHERE l.a = lower(regexp_replace(u.artist, '^\\s+|\\s+$', '', 'g'))
                    AND l.t = lower(regexp_replace(u.song, '^\\s+|\\s+$', '', 'g'))) AS loose_match
FROM u"""


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Artist and title pairs that the join key finds on more than one catalog row."""
    songs = tables.songs(spark, root).where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    everything = F.struct(*[F.col(c) for c in songs.columns])
    g = songs.groupBy("artist_name", "title").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.countDistinct("song_id").alias("song_ids"),
        F.countDistinct(everything).alias("_distinct"),
    )
    return g.where(F.col("catalog_rows") > 1).select(
        "artist_name", "title", "catalog_rows", "song_ids",
        (F.col("catalog_rows") - F.col("_distinct")).alias("repeated_rows"))


CATALOG_DUPLICATE_KEYS_SQL = """
SELECT artist_name, title, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
       count(*) - count(DISTINCT (song_id, title, artist_name, artist_id, release, year, duration, key,
                                  key_confidence, loudness, mode, tempo, song_hotttnesss,
                                  artist_hotttnesss)) AS repeated_rows
FROM songs WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def song_features_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean tempo, loudness and popularity of joined plays per event day and level."""
    gold = gold_from_warehouse(spark, root)
    return gold.groupBy("date_id", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.avg("tempo").alias("avg_tempo"),
        F.avg("loudness").alias("avg_loudness"), F.avg("song_hotttnesss").alias("avg_hotttnesss"))


SONG_FEATURES_BY_LEVEL_SQL = f"""
SELECT date_id, level, count(*) AS plays, avg(tempo) AS avg_tempo, avg(loudness) AS avg_loudness,
       avg(song_hotttnesss) AS avg_hotttnesss
FROM {GOLD_LISTEN} GROUP BY ALL"""


def decade_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each region's joined plays per release decade."""
    gold = gold_from_warehouse(spark, root)
    decade = F.when(F.col("year") > 0, F.floor(F.col("year") / 10) * 10).cast("int")
    g = gold.groupBy("stateName", decade.alias("decade")).agg(F.count(F.lit(1)).alias("plays"))
    return share_of_total(g, "plays", "share", within=["stateName"])


DECADE_SHARE_BY_STATE_SQL = f"""
WITH g AS (SELECT stateName, CAST(CASE WHEN year > 0 THEN floor(year / 10) * 10 END AS INTEGER) AS decade,
                  count(*) AS plays FROM {GOLD_LISTEN} GROUP BY ALL)
SELECT stateName, decade, plays, plays / sum(plays) OVER (PARTITION BY stateName) AS share FROM g"""


def top_songs_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The `k` most played catalog songs of each event day, by joined plays."""
    gold = gold_from_warehouse(spark, root)
    g = gold.groupBy("date_id", "song_id", "artist_name", "title").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("date_id").orderBy(F.col("plays").desc(), "song_id", "artist_name", "title")
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date_id", "rank", "song_id", "artist_name", "title", "plays"))


TOP_SONGS_DAILY_SQL = f"""
SELECT * FROM (
  SELECT date_id, CAST(row_number() OVER (PARTITION BY date_id ORDER BY count(*) DESC, song_id, artist_name, title)
                       AS INTEGER) AS rank,
         song_id, artist_name, title, count(*) AS plays
  FROM {GOLD_LISTEN} GROUP BY date_id, song_id, artist_name, title) WHERE rank <= 10"""


def top_songs_per_state(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The `k` most played catalog songs in each region name, by joined plays."""
    gold = gold_from_warehouse(spark, root)
    g = gold.groupBy("stateName", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("stateName").orderBy(F.col("plays").desc(), "song_id")
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("stateName", "rank", "song_id", "plays"))


TOP_SONGS_PER_STATE_SQL = f"""
SELECT * FROM (
  SELECT stateName, CAST(row_number() OVER (PARTITION BY stateName ORDER BY count(*) DESC, song_id) AS INTEGER) AS rank,
         song_id, count(*) AS plays
  FROM {GOLD_LISTEN} GROUP BY stateName, song_id) WHERE rank <= 3"""


def song_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily raw plays per song with the trailing seven-day average (missing days count 0)."""
    plays = tables.listen_events(spark, root, ["artist", "song", "ts"]).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("ts").isNotNull())
    daily = plays.groupBy("artist", "song", epoch_day("ts").alias("_day")).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("artist", "song").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("artist", "song", F.date_from_unix_date("_day").cast("string").alias("date_id"), "plays",
                        (F.sum("plays").over(w) / 7.0).alias("avg_7d"))


SONG_DAILY_TREND_SQL = f"""
WITH d AS (SELECT artist, song, CAST(floor(ts / 86400000) AS INTEGER) AS day, count(*) AS plays
           FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT artist, song, CAST(DATE '1970-01-01' + day AS VARCHAR) AS date_id, plays,
       sum(plays) OVER (PARTITION BY artist, song ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM d"""



def catalog_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each event day's silver plays the catalog matches exactly, and after loose spelling.

    Watching this per day shows spelling drift in the event artist names
    before it shows up as missing gold plays.
    """
    plays = silver_from_warehouse(spark, root, "listen").where(F.col("date_id").isNotNull())
    songs = tables.songs(spark, root, ["artist_name", "title"])
    exact = maybe_broadcast(songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
                            .distinct().withColumn("_exact", F.lit(1)))
    loose = maybe_broadcast(songs.select(_loose("artist_name").alias("_a"), _loose("title").alias("_t"))
                            .where(F.col("_a").isNotNull() & F.col("_t").isNotNull()).distinct()
                            .withColumn("_loose", F.lit(1)))
    j = plays.join(exact, (plays["artist"] == exact["artist_name"]) & (plays["song"] == exact["title"]), "left")
    j = j.join(loose, (_loose("artist") == loose["_a"]) & (_loose("song") == loose["_t"]), "left")
    g = j.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("_exact").alias("matched"),
        F.count("_loose").alias("loose_matched"))
    return g.withColumn("coverage", F.col("matched") / F.col("plays"))


CATALOG_COVERAGE_DAILY_SQL = f"""
WITH e AS (SELECT DISTINCT artist_name, title FROM songs WHERE artist_name IS NOT NULL AND title IS NOT NULL),
l AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\\s+|\\s+$', '', 'g')) AS a,
                      lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS t FROM songs
      WHERE artist_name IS NOT NULL AND title IS NOT NULL)
SELECT p.date_id, count(*) AS plays, count(e.title) AS matched, count(l.t) AS loose_matched,
       count(e.title) / count(*) AS coverage
FROM {SILVER_LISTEN} p
LEFT JOIN e ON p.artist = e.artist_name AND p.song = e.title
LEFT JOIN l ON lower(regexp_replace(p.artist, '^\\s+|\\s+$', '', 'g')) = l.a
           AND lower(regexp_replace(p.song, '^\\s+|\\s+$', '', 'g')) = l.t
WHERE p.date_id IS NOT NULL GROUP BY 1"""


def song_skip_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per song and event day: distinct plays and the share skipped.

    A play is skipped when the next play of the same session starts before
    the song's duration has elapsed.  The window is keyed by session, a group
    bounded by one sitting; plays without a session have no next play and are
    spread by their time.
    """
    plays = tables.listen_events(spark, root).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("ts").isNotNull()).dropDuplicates()
    w = Window.partitionBy("sessionId", F.when(F.col("sessionId").isNull(), F.col("ts"))).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("ts", "itemInSession", "artist", "song", "duration")])
    nxt = F.lead("ts").over(w)
    marked = plays.select("artist", "song", "ts", "duration",
                          F.when(F.col("sessionId").isNotNull(), nxt).alias("_next"))
    skipped = F.coalesce((F.col("_next") - F.col("ts")) < F.col("duration") * 1000, F.lit(False))
    g = marked.groupBy("artist", "song", date_id("ts").alias("date_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum(skipped.cast("int")).cast("long").alias("skips"))
    return g.withColumn("skip_rate", F.col("skips") / F.col("plays"))


SONG_SKIP_RATE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT artist, song, ts, duration,
             CASE WHEN sessionId IS NOT NULL THEN lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, artist, song, duration) END AS nx
      FROM d)
SELECT artist, song, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR) AS date_id,
       count(*) AS plays, sum(CASE WHEN coalesce(nx - ts < duration * 1000, false) THEN 1 ELSE 0 END) AS skips,
       sum(CASE WHEN coalesce(nx - ts < duration * 1000, false) THEN 1 ELSE 0 END) / count(*) AS skip_rate
FROM n GROUP BY ALL"""
