"""The four hourly rollups and the dashboard slices read from them.

Listen counts gold rows (plays joined to the catalog); the other three count
silver rows.  Each rollup is stored partitioned by the UTC day of its hour and
appended to; readers sum ``count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlog.functions.sqltext import GOLD_LISTEN, rollup_sql, silver_sql
from playlog.operators.rollup import hourly_rollup, merge_rollup, slice_rollup, with_storage_day
from playlog.plans.gold import gold_from_warehouse
from playlog.plans.silver import silver_frame, silver_from_warehouse
from playlog.session import cut_lineage, new_work_dir
from playlog.sinks.lake import APPEND, REPLACE, read_partitioned, write_partitioned
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table
from playlog.specs import SPECS, spec_for

_ROLLUP_TYPES = {
    "hour": T.LongType(), "registration": T.LongType(), "year": T.FloatType(),
    "key": T.FloatType(), "status": T.FloatType(), "duration": T.DoubleType(),
    "key_confidence": T.DoubleType(), "loudness": T.DoubleType(),
    "song_hotttnesss": T.DoubleType(), "tempo": T.DoubleType(), "count": T.LongType(),
}


def rollup_columns(kind: str) -> list[str]:
    return ["hour"] + list(spec_for(kind).rollup_dimensions) + ["count"]


def rollup_schema(kind: str, with_day: bool = True) -> T.StructType:
    fields = [T.StructField(c, _ROLLUP_TYPES.get(c, T.StringType())) for c in rollup_columns(kind)]
    if with_day:
        fields.append(T.StructField("day", T.StringType()))
    return T.StructType(fields)


def write_rollup(rollup: DataFrame, root: str, mode: str = APPEND, skip_empty: bool = True, replaces=()) -> bool:
    """Store rollup rows by the UTC day of their hour."""
    return write_partitioned(with_storage_day(rollup), root, ["day"], mode=mode, skip_empty=skip_empty, replaces=replaces)


def read_rollup(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A stored rollup, keeping ``day`` so time filters prune partitions."""
    return read_partitioned(spark, root, rollup_schema(kind))


def rollup_input(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """What a kind's rollup counts: gold rows for listen, silver rows otherwise."""
    if spec_for(kind).kind == "listen":
        return gold_from_warehouse(spark, root)
    return silver_from_warehouse(spark, root, kind)


def _rollup_query(spark: SparkSession, root: str, kind: str) -> DataFrame:
    out = new_work_dir(spark, f"rollup-{kind}")
    write_rollup(hourly_rollup(rollup_input(spark, root, kind), SPECS[kind]), out)
    return read_rollup(spark, out, kind).select(*rollup_columns(kind))


def rollup_auth_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts per hour and login dimensions, stored by day."""
    return _rollup_query(spark, root, "auth")


def rollup_listen_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Joined plays per hour and listener and song dimensions, stored by day."""
    return _rollup_query(spark, root, "listen")


def rollup_page_view_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Page views per hour and page, method, status and listener dimensions, stored by day."""
    return _rollup_query(spark, root, "page_view")


def rollup_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Subscription changes per hour and listener dimensions, stored by day."""
    return _rollup_query(spark, root, "status")


def stored_listen_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the listen rollup of a warehouse folder; return the stored table."""
    out = new_work_dir(spark, "rollup-listen")
    write_rollup(hourly_rollup(rollup_input(spark, root, "listen"), SPECS["listen"]), out)
    return read_rollup(spark, out, "listen")


def rollup_slice(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard question: joined plays per UTC day and subscription level.

    Answered from the stored listen rollup with ``slice_rollup``: the time axis
    regrouped from hours to days and counts summed per level.
    """
    return slice_rollup(stored_listen_rollup(spark, root), group_by=["level"], grain="day",
                        period_col="day_start", measure="plays")


def plays_by_state_level(spark: SparkSession, root: str) -> DataFrame:
    """Joined plays per region name and level over the whole period, from the listen rollup."""
    return slice_rollup(stored_listen_rollup(spark, root), group_by=["stateName", "level"],
                        grain="all", measure="plays")


def hourly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Joined plays per UTC hour, from the listen rollup."""
    return slice_rollup(stored_listen_rollup(spark, root), grain="hour", measure="plays")


def rollup_merge_keys(spark: SparkSession, root: str) -> DataFrame:
    """Compact an auth rollup built from one partial rollup per landing day.

    The partial rollups of all landing days are computed in one job (grouping
    also by landing day) and appended, so keys repeat across landing days.  The
    merge sums them and rewrites each stored day in place.
    """
    store = new_work_dir(spark, "rollup-auth-appended")
    bronze = bronze_from_table(tables.auth_events(spark, root), "auth")
    silver = silver_frame(bronze, tables.state_codes(spark, root), "auth")
    partial = hourly_rollup(silver, SPECS["auth"], extra_keys=["landing_date"]).drop("landing_date")
    write_rollup(partial, store, mode=APPEND)
    merge_stored_rollup(spark, store, "auth")
    return read_rollup(spark, store, "auth").select(*rollup_columns("auth"))


def merge_stored_rollup(spark: SparkSession, root: str, kind: str) -> None:
    """Rewrite every stored day of a rollup so that no key repeats.

    The merged rows are checkpointed first, so the rewrite does not read the
    files it replaces; each day is replaced by dynamic partition overwrite.
    Merging a merged rollup changes nothing.
    """
    merged = cut_lineage(with_storage_day(merge_rollup(read_rollup(spark, root, kind), spec_for(kind))))
    write_partitioned(merged, root, ["day"], mode=REPLACE)



def _rollup_reference(kind: str, source: str) -> str:
    spec = spec_for(kind)
    casts = {d: {"string": "VARCHAR", "float": "FLOAT"}[t] for d, t in spec.rollup_casts}
    return rollup_sql(source, list(spec.rollup_dimensions), casts)


ROLLUP_AUTH_HOURLY_SQL = _rollup_reference("auth", "(" + silver_sql("auth_events", list(SPECS["auth"].silver_columns)) + ")")
ROLLUP_LISTEN_HOURLY_SQL = _rollup_reference("listen", GOLD_LISTEN)
ROLLUP_PAGE_VIEW_HOURLY_SQL = _rollup_reference(
    "page_view", "(" + silver_sql("page_view_events", list(SPECS["page_view"].silver_columns)) + ")")
ROLLUP_STATUS_HOURLY_SQL = _rollup_reference(
    "status", "(" + silver_sql("status_change_events", list(SPECS["status"].silver_columns)) + ")")
ROLLUP_MERGE_KEYS_SQL = ROLLUP_AUTH_HOURLY_SQL

ROLLUP_SLICE_SQL = f"""
SELECT (ts - ts % 86400000) AS day_start, level, count(*) AS plays
FROM {GOLD_LISTEN} WHERE ts IS NOT NULL GROUP BY ALL"""

PLAYS_BY_STATE_LEVEL_SQL = f"""
SELECT stateName, level, count(*) AS plays FROM {GOLD_LISTEN} WHERE ts IS NOT NULL GROUP BY ALL"""

HOURLY_PLAYS_SQL = f"""
SELECT (ts - ts % 3600000) AS hour, count(*) AS plays FROM {GOLD_LISTEN} WHERE ts IS NOT NULL GROUP BY ALL"""
