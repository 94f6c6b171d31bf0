"""The current profile of every user, kept up to date by upserts.

An upsert appends one row for each user of its batch and reads nothing that is stored.
Readers take each user's latest row, and after a number of upserts the rows are folded
into one per user, so both stay in proportion to the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.time import landing_date
from playlog.session import new_work_dir
from playlog.sinks.versions import Versions
from playlog.sources import tables

PROFILES = "profiles"
# Upserts kept side by side before their rows are folded.
FOLD_AFTER = 16
PROFILE_FIELDS = ("level", "city", "state", "gender", "userAgent", "registration")
PROFILE_COLUMNS = ("userId", "last_seen_ts") + PROFILE_FIELDS

PROFILE_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("last_seen_ts", T.LongType()),
    T.StructField("level", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("userAgent", T.StringType()), T.StructField("registration", T.LongType()),
    T.StructField("item_in_session", T.IntegerType()), T.StructField("arrived_at", T.TimestampType()),
])


def _latest(rows: DataFrame) -> DataFrame:
    """The latest row per user by (ts, itemInSession, arrived_at), as profile rows."""
    order = F.struct("last_seen_ts", "item_in_session", "arrived_at")
    payload = F.struct(*[F.col(c) for c in PROFILE_SCHEMA.fieldNames() if c != "userId"])
    best = rows.groupBy("userId").agg(F.max_by(payload, order).alias("_p"))
    return best.select("userId", "_p.*")


def profile_rows(page_views: DataFrame) -> DataFrame:
    """Page views with a user and a time, in the stored profile shape."""
    pv = page_views.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return pv.select("userId", F.col("ts").alias("last_seen_ts"), *PROFILE_FIELDS,
                     F.col("itemInSession").alias("item_in_session"), "arrived_at")


def upsert_profiles(spark: SparkSession, page_views: DataFrame, profile_root: str) -> None:
    """Upsert the latest page view of each user into the profile table.

    All rows of a user are ranked by the same key, so an older row never
    overwrites a newer one and batches can be applied in any order.
    """
    with Versions(spark, profile_root).change() as change:
        change.write(PROFILES, _latest(profile_rows(page_views)), append=True)
        if len(change.folders(PROFILES)) > FOLD_AFTER:
            change.write(PROFILES, _latest(change.read(PROFILES, PROFILE_SCHEMA)))


def read_profiles(spark: SparkSession, profile_root: str) -> DataFrame:
    rows = Versions(spark, profile_root).latest().read(PROFILES, PROFILE_SCHEMA)
    return _latest(rows).select(*PROFILE_COLUMNS)


def landing_halves(events: DataFrame) -> tuple[list[str], list[str]]:
    """The earlier and the later landing days of `events`."""
    days = sorted(r[0] for r in events.select(landing_date("arrived_at").cast("string")).distinct().collect())
    mid = len(days) // 2
    return days[:mid], days[mid:]


def latest_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per user, built by upserting the later landing days before the earlier ones."""
    profile_root = new_work_dir(spark, "profiles")
    pv = tables.page_view_events(spark, root)
    early, late = landing_halves(pv)
    day = landing_date("arrived_at").cast("string")
    for part in (late, early):
        if part:
            upsert_profiles(spark, pv.where(day.isin(part)), profile_root)
    return read_profiles(spark, profile_root)


LATEST_USER_PROFILE_SQL = """
SELECT userId, p.ts AS last_seen_ts, p.level, p.city, p.state, p.gender, p.userAgent, p.registration FROM (
  SELECT userId, arg_max({'ts': ts, 'level': level, 'city': city, 'state': state, 'gender': gender,
                          'userAgent': userAgent, 'registration': registration},
                         (ts, itemInSession, arrived_at)) AS p
  FROM page_view_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY userId)"""
