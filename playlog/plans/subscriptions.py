"""Subscription states of users over time, stored as changes by event day.

A batch of events adds its observed states to the event days they belong to, and the
changes within those days are found again.  Changes of all other days stay as they are
stored.  Readers link the days: each user has few changes a day, however many events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.time import MINUTE_MS, date_id, floor_to, landing_date
from playlog.plans.profiles import landing_halves
from playlog.session import new_work_dir
from playlog.sinks.versions import Version, Versions
from playlog.sources import tables
from playlog.sources.lookups import strip_ws

# Of two states at the same time, the later one in this list comes second.
STATES = ("free", "paid", "cancelled")
STATE_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("date_id", T.StringType()),
])
OBSERVED, CHANGES = "observed", "changes"


def _place() -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in STATES]), F.col("state"))


def observed_states(events: DataFrame, state: Column) -> DataFrame:
    """Distinct (userId, ts, state, date_id); rows without a user, a time or a known state are left out."""
    rows = events.select("userId", "ts", state.alias("state"), date_id("ts").alias("date_id"))
    return rows.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("state").isin(*STATES)).distinct()


def state_changes(states: DataFrame, *within) -> DataFrame:
    """Rows whose state differs from the one before; the first row of each group of `within` is always one."""
    in_order = Window.partitionBy(*within).orderBy("ts", _place())
    before = states.withColumn("_before", F.lag("state").over(in_order))
    return before.where(F.col("_before").isNull() | (F.col("_before") != F.col("state"))).drop("_before")


def store_states(spark: SparkSession, observed: DataFrame, root: str) -> None:
    """Add observed states to the store at `root`, publishing them and the new changes of their days together.

    Batches may come in any order and more than once.  Changes are first found within
    minutes, so that even an account with a large share of all events is spread over tasks.
    """
    with Versions(spark, root).change() as store:
        days = set(store.write(OBSERVED, observed, ["date_id"], append=True))
        held = store.read(OBSERVED, STATE_SCHEMA, days.__contains__)
        in_minutes = state_changes(held, "userId", "date_id", floor_to("ts", MINUTE_MS))
        store.write(CHANGES, state_changes(in_minutes, "userId", "date_id"), ["date_id"])


def read_changes(store: Version) -> DataFrame:
    return store.read(CHANGES, STATE_SCHEMA)


def level_periods(changes: DataFrame) -> DataFrame:
    """Periods of one level per user; the last one is open (`valid_to` null)."""
    following = Window.partitionBy("userId").orderBy("ts", _place())
    return state_changes(changes, "userId").select(
        "userId", F.col("state").alias("level"), F.col("ts").alias("valid_from"),
        F.lead("ts").over(following).alias("valid_to"))


def daily_balance(changes: DataFrame) -> DataFrame:
    """Free and paid users at the end of each day, and how many joined, left or changed their level.

    Only users seen on a day can have moved on it, so the balance is the running sum of
    the moves, and no user is repeated for the days without events.
    """
    ends = changes.groupBy("userId", "date_id").agg(F.max_by("state", F.struct("ts", _place())).alias("now"))
    days = Window.partitionBy("userId").orderBy("date_id")
    moves = ends.withColumn("before", F.coalesce(F.lag("now").over(days), F.lit("cancelled")))
    now, before = F.col("now"), F.col("before")
    daily = moves.groupBy("date_id").agg(
        *[(F.count_if(now == s) - F.count_if(before == s)).alias(s) for s in ("free", "paid")],
        F.count_if((before == "cancelled") & (now != "cancelled")).alias("joined"),
        F.count_if((before != "cancelled") & (now == "cancelled")).alias("departed"),
        F.count_if((before == "free") & (now == "paid")).alias("upgrades"),
        F.count_if((before == "paid") & (now == "free")).alias("downgrades"))
    # One row per day.
    so_far = Window.orderBy("date_id")
    return daily.select("date_id", *[F.sum(s).over(so_far).alias(f"{s}_users") for s in ("free", "paid")],
                        "joined", "departed", "upgrades", "downgrades")


def _all_events(spark: SparkSession, root: str) -> DataFrame:
    """User, time, level, auth and arrival of all four logs; login attempts have no `auth`."""
    logs = [tables.read_table(spark, root, t) for t in tables.EVENT_TABLES]
    return reduce(DataFrame.unionByName, [
        log.select("userId", "ts", "level", "arrived_at",
                   (F.col("auth") if "auth" in log.columns else F.lit(None).cast("string")).alias("auth"))
        for log in logs])


def _stored_changes(spark: SparkSession, events: DataFrame, state: Column, name: str) -> DataFrame:
    """Changes after storing the earlier and then the later landing days."""
    store = new_work_dir(spark, name)
    for days in landing_halves(events):
        if days:
            part = events.where(landing_date("arrived_at").cast("string").isin(days))
            store_states(spark, observed_states(part, state), store)
    return read_changes(Versions(spark, store).latest())


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid periods of every user, merged from all logs."""
    level = F.lower(strip_ws("level"))
    level = F.when(level.isin("free", "paid"), level)
    return level_periods(_stored_changes(spark, _all_events(spark, root), level, "level-history"))


USER_LEVEL_HISTORY_SQL = """
WITH e AS (SELECT userId, ts, level FROM auth_events UNION ALL SELECT userId, ts, level FROM listen_events
           UNION ALL SELECT userId, ts, level FROM page_view_events
           UNION ALL SELECT userId, ts, level FROM status_change_events),
r AS (SELECT DISTINCT userId, ts, lower(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) AS level FROM e
      WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
c AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r
      WHERE level IN ('free', 'paid')),
p AS (SELECT userId, level, ts FROM c WHERE prev IS NULL OR prev <> level)
SELECT userId, level, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to FROM p"""


def subscriber_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid users at the end of each day, and who joined, left, upgraded or downgraded."""
    state = F.when(F.col("auth") == "Cancelled", "cancelled").otherwise(F.lower(strip_ws("level")))
    return daily_balance(_stored_changes(spark, _all_events(spark, root), state, "subscriber-balance"))


SUBSCRIBER_BALANCE_DAILY_SQL = """
WITH e AS (SELECT userId, ts, level, NULL AS auth FROM auth_events
           UNION ALL SELECT userId, ts, level, auth FROM listen_events
           UNION ALL SELECT userId, ts, level, auth FROM page_view_events
           UNION ALL SELECT userId, ts, level, auth FROM status_change_events),
s AS (SELECT userId, ts, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR) AS date_id,
             CASE WHEN auth = 'Cancelled' THEN 'cancelled'
                  ELSE lower(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) END AS state
      FROM e WHERE userId IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT userId, date_id, arg_max(state, (ts, list_position(['free', 'paid', 'cancelled'], state))) AS state
      FROM s WHERE state IN ('free', 'paid', 'cancelled') GROUP BY ALL),
a AS (SELECT d.date_id, u.userId, coalesce(last_value(l.state IGNORE NULLS) OVER (
             PARTITION BY u.userId ORDER BY d.date_id), 'cancelled') AS now
      FROM (SELECT DISTINCT date_id FROM l) d CROSS JOIN (SELECT DISTINCT userId FROM l) u
      LEFT JOIN l ON l.date_id = d.date_id AND l.userId = u.userId),
b AS (SELECT *, coalesce(lag(now) OVER (PARTITION BY userId ORDER BY date_id), 'cancelled') AS before FROM a)
SELECT date_id, count_if(now = 'free') AS free_users, count_if(now = 'paid') AS paid_users,
       count_if(before = 'cancelled' AND now <> 'cancelled') AS joined,
       count_if(before <> 'cancelled' AND now = 'cancelled') AS departed,
       count_if(before = 'free' AND now = 'paid') AS upgrades, count_if(before = 'paid' AND now = 'free') AS downgrades
FROM b GROUP BY date_id"""
