"""Audits over whole event logs: who can be singled out, and whether two logs agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.functions.time import date_id
from playlog.session import cut_lineage, new_work_dir
from playlog.sinks.lake import write_partitioned
from playlog.sources import tables
from playlog.specs import PAGE_NEXT_SONG

# Personal columns that are left once identifiers are dropped.
TRAITS = ("level", "city", "state", "userAgent", "gender", "registration")


def singled_out_users(events: DataFrame, traits=TRAITS) -> DataFrame:
    """(trait, users, singled_out): users with a value that no other user has, for each trait and for ``all`` together.

    A value belongs to one user when the smallest and the largest user id seen with it are
    the same, so all traits are settled by one aggregation that combines before its
    shuffle.  NULL is a value of its own; rows without a userId are left out.
    """
    profiles = events.where(F.col("userId").isNotNull()).select("userId", *(F.col(t).cast("string") for t in traits)).distinct()
    # A user's own id singles everyone out: that row counts the users.
    values = {"": ["userId"], "all": list(traits), **{t: [t] for t in traits}}
    seen = profiles.select("userId", F.inline(F.array(*(
        F.struct(F.lit(name).alias("trait"), F.array(*(F.col(c).cast("string") for c in columns)).alias("value"))
        for name, columns in values.items()
    ))))
    owners = seen.groupBy("trait", "value").agg(F.min("userId").alias("userId"), F.max("userId").alias("last"))
    counts = owners.where("userId = last").select("trait", "userId").distinct().groupBy("trait").agg(F.count(F.lit(1)).alias("n"))
    names = events.sparkSession.createDataFrame([(name,) for name in values], "trait string")
    every = names.join(counts, "trait", "left").na.fill(0, ["n"])
    users = F.max(F.when(F.col("trait") == "", F.col("n"))).over(Window.partitionBy())  # a row for each trait
    return every.select("trait", users.alias("users"), F.col("n").alias("singled_out")).where("trait != ''")


def silver_anonymity_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many users of all event logs the personal columns of silver still single out."""
    events = None
    for name in tables.EVENT_TABLES:
        rows = tables.read_table(spark, root, name, ["userId", *TRAITS])
        events = rows if events is None else events.unionByName(rows)
    return singled_out_users(events)


SILVER_ANONYMITY_AUDIT_SQL = f"""
WITH e AS ({" UNION ALL ".join(f"SELECT userId, {', '.join(TRAITS)} FROM {t} WHERE userId IS NOT NULL" for t in tables.EVENT_TABLES)}),
v AS ({" UNION ALL ".join(f"SELECT '{t}' AS trait, userId, [CAST({t} AS VARCHAR)] AS value FROM e" for t in TRAITS)}
      UNION ALL SELECT 'all', userId, [{", ".join(f"CAST({t} AS VARCHAR)" for t in TRAITS)}] FROM e),
o AS (SELECT trait, min(userId) AS userId FROM v GROUP BY trait, value HAVING count(DISTINCT userId) = 1)
SELECT trait, (SELECT count(DISTINCT userId) FROM e) AS users, count(DISTINCT o.userId) AS singled_out
FROM (SELECT DISTINCT trait FROM v) LEFT JOIN o USING (trait) GROUP BY trait"""


def compared_plays(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """One row per play (sessionId, itemInSession) with its day, the logs that hold it and whether they agree on the song."""
    columns = ["sessionId", "itemInSession", "ts", "artist", "song"]
    plays = page_views.where(F.col("page") == PAGE_NEXT_SONG)
    both = listens.select(*columns, F.lit(True).alias("listened"), F.lit(False).alias("viewed")).unionByName(
        plays.select(*columns, F.lit(False).alias("listened"), F.lit(True).alias("viewed")))
    key = ["sessionId", "itemInSession"]
    flags = [F.min("ts").alias("ts"), F.max("listened").alias("listened"), F.max("viewed").alias("viewed")]
    songs = both.dropna(subset=key).groupBy(*key, "artist", "song").agg(*flags)
    agree = F.max(F.col("listened") & F.col("viewed")).alias("same_song")
    return songs.groupBy(*key).agg(*flags, agree).withColumn("date_id", date_id("ts"))


def reconcile_plays(listens: DataFrame, page_views: DataFrame, one_sided_root: str) -> DataFrame:
    """Compare the two logs play by play: counts per event day.

    The plays that only one log holds are written to `one_sided_root`, by event day.
    """
    plays = cut_lineage(compared_plays(listens, page_views))
    write_partitioned(plays.where("listened != viewed").drop("same_song"), one_sided_root, ["date_id"])
    return plays.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.expr("listened AND viewed")).alias("in_both"),
        F.count_if(F.expr("NOT viewed")).alias("listen_only"),
        F.count_if(F.expr("NOT listened")).alias("page_view_only"),
        F.count_if(F.expr("listened AND viewed AND NOT same_song")).alias("song_differs"),
    )


def play_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Plays per event day in the play log, among page views, or in both."""
    return reconcile_plays(tables.listen_events(spark, root), tables.page_view_events(spark, root), new_work_dir(spark, "one-sided-plays"))


PLAY_LOG_RECONCILIATION_SQL = """
WITH l AS (SELECT sessionId AS s, itemInSession AS i, ts, artist, song FROM listen_events
           WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL),
v AS (SELECT sessionId AS s, itemInSession AS i, ts, artist, song FROM page_view_events
      WHERE page = 'NextSong' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
p AS (SELECT s, i, min(ts) AS ts FROM (SELECT s, i, ts FROM l UNION ALL SELECT s, i, ts FROM v) GROUP BY ALL),
f AS (SELECT p.*, (s, i) IN (SELECT (s, i) FROM l) AS a, (s, i) IN (SELECT (s, i) FROM v) AS b,
             (s, i) IN (SELECT (l.s, l.i) FROM l JOIN v ON l.s = v.s AND l.i = v.i AND l.artist IS NOT DISTINCT FROM v.artist
                        AND l.song IS NOT DISTINCT FROM v.song) AS same
      FROM p)
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR) AS date_id, count(*) AS plays,
       count(*) FILTER (a AND b) AS in_both, count(*) FILTER (NOT b) AS listen_only,
       count(*) FILTER (NOT a) AS page_view_only, count(*) FILTER (a AND b AND NOT same) AS song_differs
FROM f GROUP BY 1"""
