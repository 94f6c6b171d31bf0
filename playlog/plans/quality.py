"""Data-quality jobs: raw-line validation and quarantine, schema drift,
lateness, lookup gaps, exact-duplicate removal and silver reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.jsonlines import (
    file_name, has_integer_ts, is_json_non_object, is_json_object, kind_of_file, object_keys, trimmed,
)
from playlog.functions.sqltext import DATE_ID, STATE_LOOKUP
from playlog.functions.time import date_id, landing_date, utc_date
from playlog.plans.silver import read_silver, run_silver
from playlog.session import maybe_broadcast, new_work_dir
from playlog.sinks.lake import REPLACE, read_partitioned, write_partitioned
from playlog.sources import tables
from playlog.sources.bronze import bronze_from_table
from playlog.sources.lookups import state_lookup, strip_ws
from playlog.sources.tables import EVENT_TABLES
from playlog.specs import FILE_TO_KIND, KIND_TO_TABLE, KINDS, SPECS


def _cnt():
    return F.count(F.lit(1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``file``, ``kind``, ``text`` (trimmed), ``is_object`` and ``reason``.

    ``reason`` is the first failing test, in order: unknown_kind, empty,
    not_json, not_object, bad_ts; NULL for a line that can become an event.
    """
    df = lines.withColumn("file", file_name("path")).withColumn("kind", kind_of_file("file")) \
        .withColumn("text", trimmed("line"))
    obj = is_json_object("text")
    reason = (F.when(F.col("kind").isNull(), "unknown_kind")
              .when(F.col("text") == "", "empty")
              .when(obj, F.when(~has_integer_ts("text"), "bad_ts"))
              .when(is_json_non_object("text"), "not_object")
              .otherwise("not_json"))
    return df.withColumn("is_object", obj).withColumn("reason", reason)


def validate_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per log file and landing day: lines, JSON objects, malformed lines, objects without a usable ts."""
    lines = classify_lines(tables.event_lines(spark, root, ["path", "arrived_at", "line"]))
    no_ts = F.col("is_object") & ~has_integer_ts("text")
    return lines.groupBy("file", landing_date("arrived_at").alias("landing_date")).agg(
        _cnt().alias("lines"),
        F.sum(F.col("is_object").cast("int")).cast("long").alias("objects"),
        F.sum((~F.col("is_object")).cast("int")).cast("long").alias("malformed"),
        F.sum(no_ts.cast("int")).cast("long").alias("no_ts"))


_TEXT_SQL = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"
_CLASSIFIED_SQL = f"""
  SELECT line_id, path, arrived_at, regexp_extract(path, '([^/]*)$', 1) AS file, t,
         CASE WHEN json_valid(t) THEN json_type(t) END AS jt,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_type(t, '$.ts') END AS tt
  FROM (SELECT *, {_TEXT_SQL} AS t FROM event_lines)"""

VALIDATE_EVENT_LINES_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL})
SELECT file, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*) AS lines,
       sum(CASE WHEN jt = 'OBJECT' THEN 1 ELSE 0 END) AS objects,
       count(*) - sum(CASE WHEN jt = 'OBJECT' THEN 1 ELSE 0 END) AS malformed,
       sum(CASE WHEN jt = 'OBJECT' AND coalesce(tt NOT IN ('UBIGINT', 'BIGINT'), true) THEN 1 ELSE 0 END) AS no_ts
FROM c GROUP BY ALL"""


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("landing_date", T.StringType()),
])


def run_quarantine(spark: SparkSession, lines: DataFrame, quarantine_root: str, bronze_root: str) -> None:
    """Route raw lines: failing ones to the quarantine table, the rest to bronze envelopes.

    One classification feeds both writes (it is persisted for the two of
    them).  Both tables are partitioned by landing day, and bronze also by
    kind, and both replace the landing days they write, so a rerun changes
    nothing.
    """
    c = classify_lines(lines).withColumn("landing_date", landing_date("arrived_at").cast("string")).persist()
    bad = c.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
    write_partitioned(bad, quarantine_root, ["landing_date"], mode=REPLACE)
    good = c.where(F.col("reason").isNull()).select("line_id", "arrived_at", "line", "kind", "landing_date")
    good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "kind", "landing_date").json(bronze_root)
    c.unpersist()


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Route raw lines to quarantine or bronze; return the quarantined lines with their first failing reason."""
    work = new_work_dir(spark, "quarantine")
    run_quarantine(spark, tables.event_lines(spark, root, ["line_id", "path", "arrived_at", "line"]),
                   f"{work}/quarantine", f"{work}/bronze")
    return read_partitioned(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).select("line_id", "path", "reason")


QUARANTINE_BAD_LINES_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL})
SELECT line_id, path, reason FROM (
  SELECT line_id, path, CASE
    WHEN file NOT IN ({", ".join(f"'{f}'" for f in FILE_TO_KIND)}) THEN 'unknown_kind'
    WHEN t = '' THEN 'empty'
    WHEN jt IS NULL THEN 'not_json'
    WHEN jt <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(tt NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'bad_ts' END AS reason
  FROM c) WHERE reason IS NOT NULL"""


def declared_fields(spark: SparkSession) -> DataFrame:
    """(kind, field) for every declared field of every kind: a fixed, tiny table."""
    rows = [(k, f) for k in KINDS for f in SPECS[k].field_names]
    return spark.createDataFrame(rows, "kind string, field string")


def undeclared_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields that raw event lines carry but their kind does not declare, with line counts."""
    lines = tables.event_lines(spark, root, ["path", "line"])
    c = lines.select(kind_of_file(file_name("path")).alias("kind"), trimmed("line").alias("text")) \
        .where(F.col("kind").isNotNull())
    keys = c.select("kind", F.explode(F.array_distinct(object_keys("text"))).alias("field"))
    undeclared = keys.join(F.broadcast(declared_fields(spark)), ["kind", "field"], "left_anti")
    return undeclared.groupBy("kind", "field").agg(_cnt().alias("lines"))


def _declared_values_sql() -> str:
    return ", ".join(f"('{k}', '{f}')" for k in KINDS for f in SPECS[k].field_names)


UNDECLARED_FIELDS_REPORT_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
k AS (SELECT CASE file {" ".join(f"WHEN '{f}' THEN '{k}'" for f, k in FILE_TO_KIND.items())} END AS kind,
             unnest(list_distinct(json_keys(t))) AS field
      FROM c WHERE jt = 'OBJECT'),
d(kind, field) AS (VALUES {_declared_values_sql()})
SELECT kind, field, count(*) AS lines FROM k
WHERE kind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.kind = k.kind AND d.field = k.field)
GROUP BY ALL"""


def _all_events(spark: SparkSession, root: str, columns) -> DataFrame:
    out = None
    for kind in KINDS:
        df = tables.read_table(spark, root, KIND_TO_TABLE[kind], columns).withColumn("kind", F.lit(kind))
        out = df if out is None else out.unionByName(df)
    return out


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per kind and event day: rows, rows landing on a later UTC day, longest delay in hours."""
    ev = _all_events(spark, root, ["ts", "arrived_at"]).where(F.col("ts").isNotNull())
    delay_h = (F.unix_micros("arrived_at") - F.col("ts") * 1000) / F.lit(3.6e9)
    late = (landing_date("arrived_at") > utc_date("ts")).cast("int")
    return ev.groupBy("kind", date_id("ts").alias("date_id")).agg(
        _cnt().alias("rows"), F.sum(late).cast("long").alias("late_rows"), F.max(delay_h).alias("max_delay_hours"))


LATE_ARRIVALS_SQL = f"""
WITH e AS (
  SELECT 'auth' AS kind, ts, arrived_at FROM auth_events UNION ALL
  SELECT 'listen', ts, arrived_at FROM listen_events UNION ALL
  SELECT 'page_view', ts, arrived_at FROM page_view_events UNION ALL
  SELECT 'status', ts, arrived_at FROM status_change_events)
SELECT kind, {DATE_ID} AS date_id, count(*) AS rows,
       sum(CASE WHEN CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) >
                     DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) THEN 1 ELSE 0 END) AS late_rows,
       max((epoch_us(arrived_at) - ts * 1000) / 3.6e9) AS max_delay_hours
FROM e WHERE ts IS NOT NULL GROUP BY ALL"""


def unmatched_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Region codes in the logs that the lookup does not match, and whether a looser compare would."""
    states = _all_events(spark, root, ["state"]).where(F.col("state").isNotNull())
    counts = states.groupBy("state").agg(_cnt().alias("rows"))
    codes = tables.state_codes(spark, root)
    exact = maybe_broadcast(state_lookup(codes).select(F.col("stateCode").alias("_code")))
    unmatched = counts.join(exact, counts["state"] == exact["_code"], "left_anti")
    loose = maybe_broadcast(codes.select(F.upper(strip_ws("stateCode")).alias("_u")).distinct()
                            .withColumn("_hit", F.lit(True)))
    out = unmatched.join(loose, F.upper(strip_ws("state")) == loose["_u"], "left")
    return out.select("state", "rows", F.coalesce("_hit", F.lit(False)).alias("loose_match"))


UNMATCHED_STATE_CODES_SQL = f"""
WITH e AS (SELECT state FROM auth_events UNION ALL SELECT state FROM listen_events
           UNION ALL SELECT state FROM page_view_events UNION ALL SELECT state FROM status_change_events),
c AS (SELECT state, count(*) AS rows FROM e WHERE state IS NOT NULL GROUP BY 1),
l AS {STATE_LOOKUP}
SELECT state, rows, EXISTS (SELECT 1 FROM l WHERE upper(l.code) =
       upper(regexp_replace(c.state, '^\\s+|\\s+$', '', 'g'))) AS loose_match
FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.code = c.state)"""


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, columns unchanged; NULL equals NULL.

    A hash aggregation on every column: partial on the map side, so rows are
    combined before the shuffle, and keyed by the whole row, so even a hot
    account spreads across tasks.
    """
    return df.dropDuplicates()


def dedupe_event_tables(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the deduplicated copy of all four event tables under `out_root`."""
    for table in EVENT_TABLES:
        write_partitioned(dedupe_rows(tables.read_table(spark, root, table)), f"{out_root}/{table}.parquet", [],
                          mode="append", skip_empty=False, rebalance=False)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows removed from every event log; returns the deduplicated plays."""
    out_root = new_work_dir(spark, "deduplicated")
    dedupe_event_tables(spark, root, out_root)
    return tables.listen_events(spark, out_root)


DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"


def silver_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Run the four silver jobs and check every bronze row of each landing day arrived once.

    Raises when a landing day's silver rows differ from its bronze rows.
    """
    work = new_work_dir(spark, "silver-reconciliation")
    codes = tables.state_codes(spark, root)
    parts = []
    for kind in KINDS:
        bronze = bronze_from_table(tables.read_table(spark, root, KIND_TO_TABLE[kind]), kind)
        run_silver(spark, kind, bronze, codes, f"{work}/{kind}")
        b = bronze.groupBy(F.col("landing_date").cast("string").alias("landing_date")).agg(_cnt().alias("bronze_rows"))
        s = read_silver(spark, f"{work}/{kind}", kind).groupBy("landing_date").agg(_cnt().alias("silver_rows"))
        parts.append(b.join(s, "landing_date", "full").withColumn("kind", F.lit(kind)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("kind", "landing_date",
                     F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
                     F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"))
    out = out.withColumn("ok", F.col("bronze_rows") == F.col("silver_rows"))
    bad = out.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise RuntimeError(f"silver rows differ from bronze rows: {bad}")
    return out


SILVER_ROW_RECONCILIATION_SQL = """
WITH e AS (
  SELECT 'auth' AS kind, arrived_at FROM auth_events UNION ALL
  SELECT 'listen', arrived_at FROM listen_events UNION ALL
  SELECT 'page_view', arrived_at FROM page_view_events UNION ALL
  SELECT 'status', arrived_at FROM status_change_events)
SELECT kind, CAST(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS landing_date,
       count(*) AS bronze_rows, count(*) AS silver_rows, true AS ok
FROM e GROUP BY ALL"""
