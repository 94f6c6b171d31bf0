"""The pipeline's single steps as queries over whole tables.

Each function runs one building block of the silver, gold and rollup jobs
(lookup join, catalog join, column removal, typed dimensions, time
derivations) on a warehouse folder, so each step can be inspected and tested
on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.sqltext import DATE_ID, HOUR, SILVER_LISTEN, STATE_LOOKUP
from playlog.functions.time import DAY_MS, date_id, floor_to, hour_start
from playlog.operators.enrich import add_state_name, drop_columns, join_songs, select_song_dimensions
from playlog.operators.rollup import typed_dimensions
from playlog.plans.silver import silver_from_warehouse
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table
from playlog.specs import KIND_TO_TABLE, SONG_DIMENSION_COLUMNS, SPECS, spec_for


def join_state_name(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the region name of its code (NULL when the lookup has none)."""
    return add_state_name(tables.listen_events(spark, root), tables.state_codes(spark, root))


JOIN_STATE_NAME_SQL = f"SELECT e.*, s.stateName FROM listen_events e LEFT JOIN {STATE_LOOKUP} s ON e.state = s.code"


def join_listen_songs(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays joined to every catalog row with the same artist and title (all event days)."""
    return join_songs(silver_from_warehouse(spark, root, "listen").drop("landing_date"), tables.songs(spark, root))


JOIN_LISTEN_SONGS_SQL = f"""
SELECT p.duration, p.ts, p.auth, p.level, p.city, p.state, p.userAgent, p.gender, p.registration, p.stateName,
       {", ".join("c." + c for c in SONG_DIMENSION_COLUMNS)}, p.date_id
FROM {SILVER_LISTEN} p JOIN songs c ON p.artist = c.artist_name AND p.song = c.title"""


def _project(spark: SparkSession, root: str, kind: str) -> DataFrame:
    spec = spec_for(kind)
    bronze = bronze_from_table(tables.read_table(spark, root, KIND_TO_TABLE[kind]), kind).drop(
        "arrived_at", "landing_date")
    return drop_columns(bronze, spec.dropped)


def _project_sql(kind: str) -> str:
    spec = spec_for(kind)
    kept = [n for n in spec.field_names if n not in spec.dropped]
    return f"SELECT {', '.join(kept)} FROM {KIND_TO_TABLE[kind]}"


def project_auth(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts under the declared schema with identifying columns removed."""
    return _project(spark, root, "auth")


def project_listen(spark: SparkSession, root: str) -> DataFrame:
    """Plays under the declared schema with identifying columns removed."""
    return _project(spark, root, "listen")


def project_page_view(spark: SparkSession, root: str) -> DataFrame:
    """Page views under the declared schema with identifying and song columns removed."""
    return _project(spark, root, "page_view")


def project_status(spark: SparkSession, root: str) -> DataFrame:
    """Subscription changes under the declared schema with identifying columns removed."""
    return _project(spark, root, "status")


PROJECT_AUTH_SQL = _project_sql("auth")
PROJECT_LISTEN_SQL = _project_sql("listen")
PROJECT_PAGE_VIEW_SQL = _project_sql("page_view")
PROJECT_STATUS_SQL = _project_sql("status")


def project_song_dim(spark: SparkSession, root: str) -> DataFrame:
    """The catalog columns that gold plays carry, in their gold order."""
    return select_song_dimensions(tables.songs(spark, root))


PROJECT_SONG_DIM_SQL = f"SELECT {', '.join(SONG_DIMENSION_COLUMNS)} FROM songs"


def project_typed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Silver page views reduced to their rollup dimensions, coerced to the rollup types."""
    silver = silver_from_warehouse(spark, root, "page_view")
    return silver.select("ts", *typed_dimensions(silver, SPECS["page_view"]))


def _typed_sql() -> str:
    casts = dict(SPECS["page_view"].rollup_casts)
    dims = ", ".join(f"CAST({d} AS FLOAT) AS {d}" if d in casts else d for d in SPECS["page_view"].rollup_dimensions)
    silver = (f"(SELECT e.*, s.stateName FROM page_view_events e LEFT JOIN {STATE_LOOKUP} s ON e.state = s.code)")
    return f"SELECT ts, {dims} FROM {silver}"


PROJECT_TYPED_DIMENSIONS_SQL = _typed_sql()


def derive_date_id(spark: SparkSession, root: str) -> DataFrame:
    """Each play's event time and its UTC event day."""
    return tables.listen_events(spark, root, ["ts"]).select("ts", date_id("ts").alias("date_id"))


DERIVE_DATE_ID_SQL = f"SELECT ts, {DATE_ID} AS date_id FROM listen_events"


def derive_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each page view's epoch-ms time as a timestamp, the rollup time axis."""
    return tables.page_view_events(spark, root, ["ts"]).select("ts", F.timestamp_millis("ts").alias("event_time"))


DERIVE_EVENT_TIME_SQL = "SELECT ts, epoch_ms(ts) AS event_time FROM page_view_events"


def derive_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each login attempt's UTC hour (grouping) and UTC day (storage) buckets, epoch ms."""
    return tables.auth_events(spark, root, ["ts"]).select(
        "ts", hour_start("ts").alias("hour"), floor_to("ts", DAY_MS).alias("day"))


DERIVE_TIME_BUCKETS_SQL = f"SELECT ts, {HOUR} AS hour, ts - ts % 86400000 AS day FROM auth_events"
