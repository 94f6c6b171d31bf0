"""Audience and listening reports over the play and page-view logs.

All of them are grouped aggregations with map-side partial aggregation, so a
hot key (one hit song, one very active account) is combined before the
shuffle.  Distinct counts are two-level aggregations keyed by (group, id),
which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.sqltext import DATE_ID, SILVER_LISTEN
from playlog.functions.time import DAY_MS, HOUR_MS, date_id, epoch_day
from playlog.operators.stats import share_of_total
from playlog.plans.silver import silver_from_warehouse
from playlog.sources import tables
from playlog.sources.tables import EVENT_TABLES


def gender_level_plays(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays per event day, gender and subscription level."""
    plays = tables.listen_events(spark, root, ["ts", "gender", "level"])
    return (plays.select(date_id("ts").alias("date_id"), "gender", "level")
            .where(F.col("date_id").isNotNull())
            .groupBy("date_id", "gender", "level").agg(F.count(F.lit(1)).alias("plays")))


GENDER_LEVEL_PLAYS_SQL = f"""
SELECT date_id, gender, level, count(*) AS plays
FROM (SELECT {DATE_ID} AS date_id, gender, level FROM listen_events)
WHERE date_id IS NOT NULL GROUP BY ALL"""


def user_agent_share(spark: SparkSession, root: str) -> DataFrame:
    """Raw plays and share of all plays per user agent string."""
    plays = tables.listen_events(spark, root, ["userAgent"])
    groups = plays.groupBy("userAgent").agg(F.count(F.lit(1)).alias("plays"))
    return share_of_total(groups, "plays", "share")


USER_AGENT_SHARE_SQL = """
SELECT userAgent, count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM listen_events GROUP BY userAgent"""


def experiment_group_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays per listener and paid share of plays per experiment tag."""
    plays = tables.listen_events(spark, root, ["tag", "userId", "level"])
    g = plays.groupBy("tag").agg(
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("level") == "paid", 1).otherwise(0)).alias("paid"),
    )
    return g.select(
        "tag", "users", "plays",
        F.when(F.col("users") > 0, F.col("plays") / F.col("users")).alias("plays_per_user"),
        (F.col("paid") / F.col("plays")).alias("paid_share"),
    )


EXPERIMENT_GROUP_COMPARISON_SQL = """
SELECT tag, count(DISTINCT userId) AS users, count(*) AS plays,
       CASE WHEN count(DISTINCT userId) > 0 THEN count(*) / count(DISTINCT userId) END AS plays_per_user,
       sum(CASE WHEN level = 'paid' THEN 1 ELSE 0 END) / count(*) AS paid_share
FROM listen_events GROUP BY tag"""


def plays_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw plays per UTC hour of day and subscription level."""
    plays = tables.listen_events(spark, root, ["ts", "level"]).where(F.col("ts").isNotNull())
    hod = (F.pmod(F.col("ts"), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
    return plays.groupBy(hod.alias("hour_of_day"), "level").agg(F.count(F.lit(1)).alias("plays"))


PLAYS_BY_HOUR_OF_DAY_SQL = """
SELECT CAST(floor((ts % 86400000) / 3600000) AS INTEGER) AS hour_of_day, level, count(*) AS plays
FROM listen_events WHERE ts IS NOT NULL GROUP BY ALL"""


def listening_seconds_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays and seconds played per event day and region name, from silver plays."""
    silver = silver_from_warehouse(spark, root, "listen").where(F.col("date_id").isNotNull())
    return silver.groupBy("date_id", "stateName").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds"))


LISTENING_SECONDS_BY_STATE_SQL = f"""
SELECT date_id, stateName, count(*) AS plays, sum(duration) AS seconds
FROM {SILVER_LISTEN} WHERE date_id IS NOT NULL GROUP BY ALL"""


def _users_of_all_logs(spark: SparkSession, root: str, extra: str) -> DataFrame:
    frames = []
    for t in EVENT_TABLES:
        df = tables.read_table(spark, root, t, ["userId", extra])
        frames.append(df.withColumn("is_listen", F.lit(t == "listen_events")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per event day across all logs, and listeners among them."""
    rows = _users_of_all_logs(spark, root, "ts").where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    per_user_day = (rows.groupBy(date_id("ts").alias("date_id"), "userId")
                    .agg(F.max(F.col("is_listen").cast("int")).alias("listened")))
    return per_user_day.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("listened").cast("long").alias("listeners"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH r AS (
  SELECT userId, ts, 0 AS l FROM auth_events UNION ALL SELECT userId, ts, 1 FROM listen_events
  UNION ALL SELECT userId, ts, 0 FROM page_view_events UNION ALL SELECT userId, ts, 0 FROM status_change_events)
SELECT {DATE_ID} AS date_id, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN l = 1 THEN userId END) AS listeners
FROM r WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""


def new_registrations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per UTC day among users seen in any event log."""
    rows = _users_of_all_logs(spark, root, "registration").where(
        F.col("userId").isNotNull() & F.col("registration").isNotNull())
    users = rows.groupBy("userId").agg(F.min("registration").alias("registration"))
    return users.groupBy(date_id("registration").alias("reg_date")).agg(F.count(F.lit(1)).alias("new_users"))


NEW_REGISTRATIONS_DAILY_SQL = """
WITH r AS (
  SELECT userId, registration FROM auth_events UNION ALL SELECT userId, registration FROM listen_events
  UNION ALL SELECT userId, registration FROM page_view_events
  UNION ALL SELECT userId, registration FROM status_change_events),
u AS (SELECT userId, min(registration) AS reg FROM r
      WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY 1)
SELECT CAST(DATE '1970-01-01' + CAST(floor(reg / 86400000) AS INTEGER) AS VARCHAR) AS reg_date,
       count(*) AS new_users FROM u GROUP BY 1"""


def time_to_first_play(spark: SparkSession, root: str) -> DataFrame:
    """Hours from sign-up to each user's first play."""
    plays = tables.listen_events(spark, root, ["userId", "ts", "registration"]).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("registration").isNotNull())
    u = plays.groupBy("userId").agg(F.min("registration").alias("registration"), F.min("ts").alias("first_play_ts"))
    return u.withColumn("hours", (F.col("first_play_ts") - F.col("registration")) / F.lit(HOUR_MS))


TIME_TO_FIRST_PLAY_SQL = """
SELECT userId, min(registration) AS registration, min(ts) AS first_play_ts,
       (min(ts) - min(registration)) / 3600000 AS hours
FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL AND registration IS NOT NULL GROUP BY 1"""


def user_daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and event day: distinct plays, seconds listened and distinct songs."""
    plays = tables.listen_events(spark, root).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    distinct_rows = plays.dropDuplicates()
    return distinct_rows.groupBy("userId", date_id("ts").alias("date_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("duration").alias("seconds"),
        F.countDistinct("artist", "song").alias("distinct_songs"),
    )


USER_DAILY_LISTENING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL)
SELECT userId, {DATE_ID} AS date_id, count(*) AS plays, sum(duration) AS seconds,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS distinct_songs
FROM d GROUP BY ALL"""


def _week_start(ms_col) -> F.Column:
    # 1970-01-05 was a Monday, four days after the epoch.
    d = epoch_day(ms_col) - F.lit(4)
    return F.date_from_unix_date(d - F.pmod(d, F.lit(7)) + F.lit(4))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the listeners whose first play fell in a week, how many played in each later week."""
    plays = tables.listen_events(spark, root, ["userId", "ts"]).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull())
    user_weeks = plays.select("userId", _week_start("ts").alias("week")).distinct()
    cohorts = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    active = (user_weeks.join(cohorts, "userId")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId,
             DATE '1970-01-01' + CAST(floor((floor(ts / 86400000) - 4) / 7) * 7 + 4 AS INTEGER) AS week
           FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active_users
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY ALL"""


def top_artists(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The `k` most played artists from raw plays, with their distinct listeners."""
    plays = tables.listen_events(spark, root, ["artist", "userId"]).where(F.col("artist").isNotNull())
    g = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))
    top = g.orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("artist").asc())
    return top.select(F.row_number().over(w).alias("rank"), "artist", "plays", "listeners")


TOP_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artist) AS INTEGER) AS rank, artist,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE artist IS NOT NULL GROUP BY artist
ORDER BY plays DESC, artist LIMIT 20"""


def listener_retention_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention split by the level of each listener's first play.

    The cohort is the Monday-based week of the first play and that play's
    level (among plays at the same first time, the smallest non-NULL level);
    active_users counts cohort members with a play in each later week.
    """
    plays = tables.listen_events(spark, root, ["userId", "ts", "level"]).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull())
    first = F.min(F.struct(F.col("ts"), F.col("level").isNull(), F.col("level")))
    users = plays.groupBy("userId").agg(first.alias("_f")).select(
        "userId", _week_start(F.col("_f.ts")).alias("cohort_week"), F.col("_f.level").alias("level"))
    user_weeks = plays.select("userId", _week_start("ts").alias("week")).distinct()
    active = (user_weeks.join(users, "userId")
              .select("cohort_week", "level", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "level", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = users.groupBy(F.col("cohort_week").alias("_w"), F.col("level").alias("_l")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    cond = (F.col("cohort_week") == F.col("_w")) & F.col("level").eqNullSafe(F.col("_l"))
    return active.join(sizes, cond).select("cohort_week", "level", "week_offset", "cohort_size", "active_users")


LISTENER_RETENTION_BY_LEVEL_SQL = """
WITH p AS (SELECT userId, ts, level FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userId, min(ts) AS t FROM p GROUP BY 1),
c AS (SELECT f.userId,
             DATE '1970-01-01' + CAST(floor((floor(f.t / 86400000) - 4) / 7) * 7 + 4 AS INTEGER) AS cohort_week,
             min(p.level) AS level
      FROM f JOIN p ON p.userId = f.userId AND p.ts = f.t GROUP BY 1, 2),
w AS (SELECT DISTINCT userId,
             DATE '1970-01-01' + CAST(floor((floor(ts / 86400000) - 4) / 7) * 7 + 4 AS INTEGER) AS week FROM p),
s AS (SELECT cohort_week, level, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_week, c.level, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active_users
FROM w JOIN c USING (userId) JOIN s ON s.cohort_week = c.cohort_week AND s.level IS NOT DISTINCT FROM c.level
GROUP BY ALL"""
