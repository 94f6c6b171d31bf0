"""Hourly count rollups and the dashboard queries over them.

A rollup is a flat GROUP BY on the UTC hour and every dimension with one
measure, ``count`` (input rows).  It is not SQL ROLLUP: there are no subtotal
rows.  NULL is a group of its own and text compares exactly.

Rollups are stored partitioned by ``day`` (the UTC day of ``hour``) and are
appended to, so a key can appear in several stored rows; every reader sums
``count``, and ``merge_rollup`` compacts the repeats away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import DAY_MS, HOUR_MS, WEEK_MS, date_id, floor_to, hour_start
from playlog.session import cut_lineage, maybe_broadcast
from playlog.specs import KindSpec

# 1970-01-05 was a Monday: weeks start on Mondays at this offset from the epoch.
MONDAY_OFFSET_MS = 4 * DAY_MS


def typed_dimensions(df: DataFrame, spec: KindSpec) -> list[Column]:
    """The kind's rollup dimensions, coerced to their rollup types.

    A dimension the input lacks reads as NULL.  ``try_cast`` keeps a value
    that cannot be coerced (a letter as ``key``) from failing the job.
    """
    casts = dict(spec.rollup_casts)
    present = set(df.columns)
    out = []
    for d in spec.rollup_dimensions:
        c = F.col(d) if d in present else F.lit(None)
        if d in casts:
            c = c.try_cast(casts[d])
        out.append(c.alias(d))
    return out


def hourly_rollup(df: DataFrame, spec: KindSpec, extra_keys=()) -> DataFrame:
    """Count rows per (hour, dimensions); rows with NULL ``ts`` are left out.

    The aggregation is partial on the map side, so even a key holding a large
    share of rows is combined before the shuffle.
    """
    rows = df.where(F.col("ts").isNotNull())
    keyed = rows.select(*[F.col(k) for k in extra_keys], hour_start("ts").alias("hour"), *typed_dimensions(rows, spec))
    keys = list(extra_keys) + ["hour"] + list(spec.rollup_dimensions)
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


# Tasks that share the rows of one day when whole days are rolled up.
DAY_PARTS = 16
# Rollup dimensions that tell listeners apart in most cases.
LISTENER_KEYS = ("registration", "city", "userAgent")


def daily_rollup(df: DataFrame, spec: KindSpec) -> DataFrame:
    """The hourly rollup with its storage day, dealt out so that each day can be written as a few files.

    A listener's rows of an hour stay together on their way, where they compress well.
    """
    rows = df.where(F.col("ts").isNotNull()).withColumn("day", date_id("ts"))
    part = F.pmod(F.xxhash64(hour_start("ts"), *LISTENER_KEYS), F.lit(DAY_PARTS))
    rows = rows.withColumn("_part", part).repartition("day", "_part")
    rollup = hourly_rollup(rows, spec, extra_keys=["day", "_part"])
    return rollup.select("hour", *spec.rollup_dimensions, "count", "day")


def of_listeners(rows: DataFrame, listeners: DataFrame, others: bool = False) -> DataFrame:
    """Rows (of a rollup, or of what it counts) whose ``LISTENER_KEYS`` are in `listeners`; with `others`, all other rows."""
    wanted = listeners.select(*[F.col(k).alias(f"_r_{k}") for k in LISTENER_KEYS])
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in LISTENER_KEYS]
    return rows.join(wanted, same, "left_anti" if others else "left_semi")


def add_to_rollup(stored: DataFrame, added: DataFrame, spec: KindSpec) -> DataFrame:
    """A stored rollup (with ``day``) after the rows of the rollup `added` came on top; no key repeats.

    Only stored rows whose key is also in `added` are grouped again.  All others pass
    through, so a few late events do not shuffle the whole day.
    """
    keys = ["day", "hour", *spec.rollup_dimensions]
    added = cut_lineage(added)
    again = maybe_broadcast(added.select(*[F.col(k).alias(f"_r_{k}") for k in keys]))
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    met = stored.join(again, same, "left_semi").unionByName(added)
    summed = met.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))
    return stored.join(again, same, "left_anti").unionByName(summed)


def with_storage_day(rollup: DataFrame) -> DataFrame:
    """Add ``day``, the storage partition: the UTC day of ``hour``."""
    return rollup.withColumn("day", date_id("hour"))


def period_start(hour, grain: str) -> Column:
    """Floor an epoch-ms hour to `grain`: hour, day, week (Mondays) or month."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    if grain == "hour":
        return floor_to(hour, HOUR_MS)
    if grain == "day":
        return floor_to(hour, DAY_MS)
    if grain == "week":
        shifted = hour - F.lit(MONDAY_OFFSET_MS)
        return shifted - F.pmod(shifted, F.lit(WEEK_MS)) + F.lit(MONDAY_OFFSET_MS)
    if grain == "month":
        first = F.trunc(F.date_from_unix_date(((hour - F.pmod(hour, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")), "month")
        return F.unix_date(first).cast("long") * F.lit(DAY_MS)
    raise ValueError("grain must be hour, day, week, month or all")


def slice_rollup(rollup: DataFrame, group_by=(), grain: str = "hour", start_ms: int | None = None,
                 end_ms: int | None = None, where: Column | dict | None = None,
                 period_col: str = "hour", measure: str = "count") -> DataFrame:
    """Answer a dashboard question from a stored rollup.

    Keeps hours in [start_ms, end_ms), applies `where` (a Column, or a dict of
    dimension -> value or list of values; None selects NULL), regroups by
    `group_by` at `grain` (``all`` drops the time axis) and sums ``count``.
    Summing also merges keys repeated by daily appends.  A time range given on
    a stored rollup also prunes its ``day`` partitions.
    """
    df = rollup
    if start_ms is not None:
        df = df.where(F.col("hour") >= F.lit(start_ms))
        if "day" in df.columns:
            df = df.where(F.col("day") >= date_id(F.lit(start_ms)))
    if end_ms is not None:
        df = df.where(F.col("hour") < F.lit(end_ms))
        if "day" in df.columns:
            df = df.where(F.col("day") <= date_id(F.lit(end_ms)))
    if isinstance(where, dict):
        for k, v in where.items():
            if v is None:
                df = df.where(F.col(k).isNull())
            elif isinstance(v, (list, tuple, set)):
                df = df.where(F.col(k).isin(list(v)))
            else:
                df = df.where(F.col(k) == F.lit(v))
    elif where is not None:
        df = df.where(where)
    keys = [F.col(g) for g in group_by]
    if grain != "all":
        keys = [period_start("hour", grain).alias(period_col)] + keys
    return df.groupBy(*keys).agg(F.sum("count").cast("long").alias(measure))


def merge_rollup(stored: DataFrame, spec: KindSpec) -> DataFrame:
    """One row per (hour, dimensions) with the stored counts summed."""
    keys = ["hour"] + list(spec.rollup_dimensions)
    return stored.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))
