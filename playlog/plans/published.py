"""The lake as published versions: events, silver, gold and rollups always fit together.

Each function here is one change of a ``Versions`` store: readers see either none or all
of what it does.  Tables are named ``events/<kind>``, ``silver/<kind>``, ``gold/listen``
and ``rollup/<kind>``.  Events and silver are split by event day and landing day, gold
by event day and catalog, rollups by event day.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.sqltext import DATE_ID
from playlog.functions.time import date_id
from playlog.operators.enrich import add_state_name, select_song_dimensions
from playlog.operators.rollup import LISTENER_KEYS, add_to_rollup, daily_rollup, of_listeners
from playlog.plans.gold import gold_frame, gold_schema
from playlog.plans.rollups import rollup_schema
from playlog.plans.silver import silver_frame, silver_schema
from playlog.session import cut_lineage, maybe_broadcast, new_work_dir, run_concurrently
from playlog.sinks.lake import NULL_PARTITION, list_dirs, partition_dir, read_partitioned, write_partitioned
from playlog.sinks.versions import Change, Version, Versions
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table
from playlog.specs import KIND_TO_TABLE, KINDS, PAGE_CANCELLATION_CONFIRMATION, SPECS, spec_for

LANDED = ["date_id", "landing_date"]
# Gold rows of a day also say which catalog they were joined to.
GOLD_PARTITION = ["date_id", "catalog"]


def event_schema(kind: str) -> T.StructType:
    """Stored events: the declared fields with their arrival and both days."""
    return T.StructType(spec_for(kind).schema.fields + [
        T.StructField("arrived_at", T.TimestampType()), *(T.StructField(c, T.StringType()) for c in LANDED)])


def stored_events(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("date_id", date_id("ts")).withColumn("landing_date", F.col("landing_date").cast("string"))


def _event_day(partition: str) -> str:
    return partition.split("/")[0].split("=", 1)[1]


def land_events(spark: SparkSession, root: str, folder: str, kinds: Iterable[str] = KINDS) -> dict[str, DataFrame]:
    """Store the typed event tables below `folder` by landing day, as the collector does, and return them by kind.

    A daily run then reads only its own landing day.  The events of a listener lie
    together: what they repeat takes little room, here and in every later shuffle.
    """
    landed = {}
    for kind in kinds:
        events = bronze_from_table(tables.read_table(spark, root, KIND_TO_TABLE[kind]), kind)
        events = events.withColumn("landing_date", F.col("landing_date").cast("string"))
        write_partitioned(events, f"{folder}/{kind}", ["landing_date"], rebalance=False, order_by=["userId", "ts"])
        landed[kind] = read_partitioned(spark, f"{folder}/{kind}", events.schema)
    return landed


def catalog_mark(catalog: DataFrame) -> str:
    """A short text that is equal for catalogs with the same songs and differs for others."""
    songs = select_song_dimensions(catalog)
    row = F.xxhash64(F.to_json(F.struct(*songs.columns))).cast("decimal(38,0)")
    content = songs.agg(F.count(F.lit(1)), F.sum(row)).first()
    return "c" + hashlib.sha256(str(tuple(content)).encode()).hexdigest()[:12]


def _write_silver(change: Change, kind: str, events: DataFrame, codes: DataFrame, replaces: Iterable[str],
                  rebalance: bool = False) -> list[str]:
    return change.write(f"silver/{kind}", silver_frame(events, codes, kind), LANDED, replaces, rebalance=rebalance)


def _names_are(rollup: DataFrame, codes: DataFrame) -> bool:
    """True when the region names of a stored rollup are those that `codes` gives."""
    stored = rollup.select("state", F.col("stateName").alias("_stored")).distinct()
    return add_state_name(stored, codes).where(~F.col("stateName").eqNullSafe(F.col("_stored"))).isEmpty()


def _refresh_days(change: Change, kind: str, written: Iterable[str], changed: set[str], catalog: DataFrame,
                  listeners: DataFrame | None = None) -> None:
    """Bring gold and rollup of event days in line with the change's silver rows.

    `written` names the silver partitions with new rows, and `changed` the event days of which
    stored rows were replaced or removed.  Those days are built from all their silver rows, and
    so are days whose gold rows come from another catalog.  To any other day the new
    rows are added: the result is the same, and its stored rows are not joined again.

    With `listeners`, only rows of these (``LISTENER_KEYS``) differ from before.  The rollup rows
    of all others are then kept as they are.
    """
    written = set(written)
    changed = changed - {NULL_PARTITION}
    days = changed | {_event_day(p) for p in written} - {NULL_PARTITION}
    if not days:
        return
    stored = {_event_day(p) for p in change.partitions(f"rollup/{kind}")}
    if kind == "listen":
        mark = catalog_mark(catalog)
        gold = change.partitions("gold/listen")
        stored &= {_event_day(p) for p in gold if p.endswith(f"={mark}")}
    added = (days - changed) & stored
    whole = days - added
    new = lambda p: _event_day(p) in whole or (_event_day(p) in added and p in written)
    source, schema, newest = f"silver/{kind}", silver_schema(kind), False
    if kind == "listen":
        rows = gold_frame(change.read(source, schema, new), catalog).withColumn("catalog", F.lit(mark))
        joined = set(change.write("gold/listen", rows, GOLD_PARTITION, [p for p in gold if _event_day(p) in whole],
                                  append=True, rebalance=False))
        source, schema, newest, new = "gold/listen", gold_schema(), True, joined.__contains__
    rollups = []
    partly = whole & stored if listeners is not None else set()
    if whole - partly:
        rows = change.read(source, schema, lambda p: _event_day(p) in whole - partly and new(p), newest)
        rollups.append(daily_rollup(rows, SPECS[kind]))
    if partly:
        rows = change.read(source, schema, lambda p: _event_day(p) in partly and new(p), newest)
        before = change.read(f"rollup/{kind}", rollup_schema(kind), lambda p: _event_day(p) in partly)
        rollups += [of_listeners(before, listeners, others=True), daily_rollup(of_listeners(rows, listeners), SPECS[kind])]
    if added:
        late = daily_rollup(change.read(source, schema, lambda p: _event_day(p) in added and new(p), newest), SPECS[kind])
        before = change.read(f"rollup/{kind}", rollup_schema(kind), lambda p: _event_day(p) in added)
        rollups.append(add_to_rollup(before, late, SPECS[kind]))
    change.write(f"rollup/{kind}", reduce(DataFrame.unionByName, rollups), ["day"], [partition_dir("day", d) for d in days],
                 rebalance=False)


def publish_landing_days(lake: Versions, bronze_by_kind: dict[str, DataFrame], codes: DataFrame, catalog: DataFrame,
                         landing_dates: Iterable[str]) -> dict[str, list[str]]:
    """Take landing days of the given kinds through silver, gold and rollups as one version.

    Every event day that they touch is brought in line with all its silver rows, also when
    rows are late.  Publishing landing days again replaces what they had stored.  Returns
    the refreshed event days by kind.
    """
    landings = [str(d) for d in landing_dates]
    refreshed: dict[str, list[str]] = {}
    with lake.change() as change:
        def step(kind: str) -> None:
            landed = bronze_by_kind[kind].where(F.col("landing_date").isin(landings))
            before = [p for p in change.partitions(f"silver/{kind}") if p.split("/landing_date=")[1] in landings]
            written = _write_silver(change, kind, landed, codes, before, rebalance=True)
            _refresh_days(change, kind, written, {_event_day(p) for p in before}, catalog)
            refreshed[kind] = sorted({_event_day(p) for p in [*before, *written]} - {NULL_PARTITION})

        run_concurrently(step, list(bronze_by_kind))
    return refreshed


def publish_landing_day(lake: Versions, bronze_by_kind: dict[str, DataFrame], codes: DataFrame, catalog: DataFrame,
                        landing_date: str) -> int:
    """Publish one landing day, see ``publish_landing_days``; returns the number of the latest version."""
    publish_landing_days(lake, bronze_by_kind, codes, catalog, [landing_date])
    return lake.latest().number


def publish_events(lake: Versions, bronze_by_kind: dict[str, DataFrame], codes: DataFrame, catalog: DataFrame) -> int:
    """Store whole event logs and all tables derived from them as one version; returns its number."""
    with lake.change() as change:
        def step(kind: str) -> None:
            # Logs are collected by landing day, so their rows are written from where they were read.
            change.write(f"events/{kind}", stored_events(bronze_by_kind[kind]), LANDED, change.partitions(f"events/{kind}"),
                         rebalance=False)
            events = change.read(f"events/{kind}", event_schema(kind))
            before = change.partitions(f"silver/{kind}")
            written = _write_silver(change, kind, events, codes, before)
            _refresh_days(change, kind, written, {_event_day(p) for p in [*before, *written]}, catalog)

        run_concurrently(step, list(bronze_by_kind))
    return lake.latest().number


def erase_users(lake: Versions, users: DataFrame, codes: DataFrame, catalog: DataFrame) -> dict[str, list[str]]:
    """Remove all events of `users` (userId) and bring every derived table in line, as one version.

    Only the event days on which these users have rows are written again; days of which
    nothing is left go.  Returns those days by kind.  Erasing the same users again finds
    no such day and changes nothing.  Earlier versions still hold the users' rows until
    their folders are removed.
    """
    users = maybe_broadcast(cut_lineage(users.where(F.col("userId").isNotNull()).select("userId").distinct()))
    affected: dict[str, list[str]] = {}
    with lake.change() as change:
        def step(kind: str) -> None:
            name = f"events/{kind}"
            touched = change.read(name, event_schema(kind)).join(users, "userId", "left_semi")
            touched = cut_lineage(touched.select("date_id", *LISTENER_KEYS).distinct())
            days = {NULL_PARTITION if d is None else d for (d,) in touched.select("date_id").distinct().collect()}
            if not days:
                return
            affected[kind] = sorted(days)
            of_days = lambda p: _event_day(p) in days
            old = {table: [p for p in change.partitions(table) if of_days(p)] for table in (name, f"silver/{kind}")}
            kept = change.read(name, event_schema(kind), of_days).join(users, "userId", "left_anti")
            # Stored files hold one partition each, so what is kept of them is written from where it was read.
            change.write(name, kept.select(*event_schema(kind).fieldNames()), LANDED, old[name], rebalance=False)
            written = _write_silver(change, kind, change.read(name, event_schema(kind), of_days), codes, old[f"silver/{kind}"])
            rollup = change.read(f"rollup/{kind}", rollup_schema(kind), of_days)
            listeners = maybe_broadcast(touched.select(*LISTENER_KEYS).distinct()) if _names_are(rollup, codes) else None
            _refresh_days(change, kind, written, days, catalog, listeners)

        run_concurrently(step, [k for k in KINDS if change.partitions(f"events/{k}")])
    return affected


def cancelled_users(version: Version) -> DataFrame:
    """Users whose cancellation was confirmed."""
    views = version.read("events/page_view", event_schema("page_view"))
    return views.where(F.col("page") == PAGE_CANCELLATION_CONFIRMATION).select("userId")


def _rows_by_day(version: Version, kind: str) -> DataFrame:
    return version.read(f"events/{kind}", event_schema(kind)).groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))


def erase_cancelled_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase users who cancelled from a lake of all events: rows erased and kept, and what the rollups count afterwards."""
    work = new_work_dir(spark, "lake")
    lake = Versions(spark, f"{work}/published")
    codes, catalog = tables.state_codes(spark, root), tables.songs(spark, root)
    publish_events(lake, land_events(spark, root, f"{work}/landed"), codes, catalog)
    before = lake.latest()
    erase_users(lake, cancelled_users(before), codes, catalog)
    after = lake.latest()
    out = None
    for kind in KINDS:
        kept = _rows_by_day(after, kind).select(F.col("date_id").alias("kept_day"), F.col("n").alias("kept"))
        counts = (after.read(f"rollup/{kind}", rollup_schema(kind)).groupBy(F.col("day").alias("counted_day"))
                  .agg(F.sum("count").alias("counted")))
        days = (_rows_by_day(before, kind)
                .join(kept, F.col("date_id").eqNullSafe(F.col("kept_day")), "left")
                .join(counts, F.col("date_id") == F.col("counted_day"), "left"))
        left = F.coalesce("kept", F.lit(0))
        rows = days.select(F.lit(kind).alias("kind"), "date_id", (F.col("n") - left).alias("erased_rows"),
                           left.alias("kept_rows"), F.coalesce("counted", F.lit(0)).alias("rollup_count"))
        out = rows if out is None else out.unionByName(rows)
    return out


ERASE_CANCELLED_USERS_SQL = f"""
WITH gone AS (SELECT DISTINCT userId FROM page_view_events WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL),
found AS (SELECT artist_name, title, count(*) AS n FROM songs GROUP BY ALL),
e AS ({" UNION ALL ".join(
    f"SELECT '{k}' AS kind, ts, userId, {'artist, song' if k == 'listen' else 'NULL AS artist, NULL AS song'} FROM {KIND_TO_TABLE[k]}"
    for k in KINDS)}),
d AS (SELECT e.kind, {DATE_ID} AS date_id, e.userId IS NOT NULL AND e.userId IN (FROM gone) AS erased,
             CASE WHEN ts IS NULL THEN 0 WHEN kind = 'listen' THEN coalesce(f.n, 0) ELSE 1 END AS counted
      FROM e LEFT JOIN found f ON e.artist = f.artist_name AND e.song = f.title)
SELECT kind, date_id, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS kept_rows,
       CAST(coalesce(sum(counted) FILTER (NOT erased), 0) AS BIGINT) AS rollup_count
FROM d GROUP BY ALL"""


def version_counts(lake: Versions) -> DataFrame:
    """(version, date_id, silver_rows, gold_rows, rollup_count) of the plays in every published version.

    Versions share most of their files, so each file is counted once and the counts are
    added up for every version that has it.
    """
    def counts(table: str, schema: T.StructType, columns: list[str], measure: F.Column, name: str) -> DataFrame:
        day = F.col(columns[0]).alias("date_id")
        files = lake.all_written(table, schema, columns).groupBy("partition", "write", day).agg(measure.alias("n"))
        return (files.join(lake.contents(table), ["partition", "write"]).groupBy("version", "date_id")
                .agg(F.sum("n").cast("long").alias(name)))

    rows = F.count(F.lit(1))
    silver = counts("silver/listen", silver_schema("listen"), LANDED, rows, "silver_rows")
    gold = counts("gold/listen", gold_schema().add("catalog", "string"), GOLD_PARTITION, rows, "gold_rows")
    rollup = counts("rollup/listen", rollup_schema("listen"), ["day"], F.sum("count"), "rollup_count")
    keys = ["version", "date_id"]
    return silver.join(gold, keys, "left").join(rollup, keys, "left").na.fill(0, ["gold_rows", "rollup_count"])


def lake_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish every landing day of plays as a version, then count what each version holds per event day."""
    work = new_work_dir(spark, "lake")
    landed = land_events(spark, root, f"{work}/landed", ["listen"])
    lake = Versions(spark, f"{work}/published")
    codes, catalog = tables.state_codes(spark, root), tables.songs(spark, root)
    days = [d.split("=", 1)[1] for d in list_dirs(spark, f"{work}/landed/listen")]
    published = [(publish_landing_day(lake, landed, codes, catalog, day), day) for day in days]
    by_version = spark.createDataFrame(published, "version int, landing_date string")
    return version_counts(lake).join(F.broadcast(by_version), "version").select(
        "version", F.col("landing_date").cast("date").alias("landing_date"), "date_id", "silver_rows", "gold_rows", "rollup_count")


LAKE_VERSIONS_SQL = f"""
WITH found AS (SELECT artist_name, title, count(*) AS n FROM songs GROUP BY ALL),
l AS (SELECT {DATE_ID} AS date_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS landed,
             CASE WHEN ts IS NULL THEN 0 ELSE coalesce(f.n, 0) END AS joined
      FROM listen_events p LEFT JOIN found f ON p.artist = f.artist_name AND p.song = f.title),
v AS (SELECT landed AS landing_date, CAST(row_number() OVER (ORDER BY landed) AS INTEGER) AS version
      FROM (SELECT DISTINCT landed FROM l))
SELECT version, landing_date, date_id, count(*) AS silver_rows, CAST(sum(joined) AS BIGINT) AS gold_rows,
       CAST(sum(joined) AS BIGINT) AS rollup_count
FROM v JOIN l ON l.landed <= v.landing_date GROUP BY ALL"""
