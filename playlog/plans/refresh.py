"""The daily refresh: landing days through silver, gold and the four rollups.

Each landing day is written to silver in rerun-safe mode.  Every event day
(``date_id``) that the landing day touches is then brought in line with all of its
silver rows so far: gold for listen, and the hourly rollup for each kind.  Late rows
therefore raise their own day's counts, and running a landing day again leaves every
table unchanged.

A refresh publishes all tables together as the next version of the lake, so a run
that stops halfway changes nothing that readers see.

``refresh`` accepts several landing days at once: a catch-up after an outage
is then one silver job per kind and one refresh per table, not one per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.sqltext import DATE_ID, GOLD_LISTEN
from playlog.plans.published import land_events, publish_landing_days
from playlog.plans.rollups import rollup_schema
from playlog.plans.silver import silver_schema
from playlog.session import new_work_dir
from playlog.sinks.versions import Versions
from playlog.sources import tables
from playlog.specs import KINDS, SPECS


@dataclass(frozen=True)
class Lake:
    """Where the refresh keeps its tables."""

    root: str

    def landed(self) -> str:
        return f"{self.root}/bronze"

    def published(self, spark: SparkSession) -> Versions:
        """The silver, gold and rollup tables; ``latest()`` reads them."""
        return Versions(spark, f"{self.root}/published")


def refresh(spark: SparkSession, lake: Lake, bronze_by_kind: dict, codes: DataFrame, catalog: DataFrame,
            landing_dates) -> dict:
    """Take the given landing days through silver, gold and the rollups.

    `bronze_by_kind` maps each kind to its bronze rows (with ``landing_date``).
    Returns the event days refreshed per kind.  They include days that an earlier run
    of the same landing days had rows for, so a rerun leaves nothing stale behind.
    """
    return publish_landing_days(lake.published(spark), bronze_by_kind, codes, catalog, landing_dates)


def landing_days(bronze_by_kind: dict) -> list[str]:
    """All landing days of the bronze inputs, in order."""
    out = None
    for df in bronze_by_kind.values():
        d = df.select(F.col("landing_date").cast("string").alias("d"))
        out = d if out is None else out.unionByName(d)
    return sorted(r[0] for r in out.distinct().collect())


def refresh_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per kind and event day: silver rows, stored rollup rows and their summed count."""
    parts, tables_now = [], lake.published(spark).latest()
    for kind in KINDS:
        s = (tables_now.read(f"silver/{kind}", silver_schema(kind)).where(F.col("date_id").isNotNull())
             .groupBy("date_id").agg(F.count(F.lit(1)).alias("silver_rows")))
        r = (tables_now.read(f"rollup/{kind}", rollup_schema(kind)).groupBy(F.col("day").alias("date_id"))
             .agg(F.count(F.lit(1)).alias("rollup_rows"), F.sum("count").alias("rollup_count")))
        parts.append(s.join(r, "date_id", "full").withColumn("kind", F.lit(kind)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "date_id",
                      F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                      F.coalesce("rollup_rows", F.lit(0)).alias("rollup_rows"),
                      F.coalesce("rollup_count", F.lit(0)).cast("long").alias("rollup_count"))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Process every landing day in order, then report silver rows and rollup totals per event day."""
    lake = Lake(new_work_dir(spark, "lake"))
    bronze = land_events(spark, root, lake.landed())
    codes = tables.state_codes(spark, root)
    catalog = tables.songs(spark, root)
    for day in landing_days(bronze):
        refresh(spark, lake, bronze, codes, catalog, [day])
    return refresh_summary(spark, lake)


_KIND_SOURCES = {
    "auth": "auth_events", "page_view": "page_view_events", "status": "status_change_events",
}

DAILY_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{k}' AS kind, date_id, count(*) AS silver_rows, count(DISTINCT (hour, dims)) AS rollup_rows,
       count(*) AS rollup_count
FROM (SELECT {DATE_ID} AS date_id, ts - ts % 3600000 AS hour,
             ({", ".join(["level", "city", "state", "stateName", "gender", "userAgent", "registration"]
                         + [d if d not in dict(SPECS[k].rollup_casts) else f"CAST({d} AS VARCHAR)"
                            for d in SPECS[k].rollup_extra])}) AS dims
      FROM (SELECT e.*, s.stateName FROM {t} e LEFT JOIN
            (SELECT regexp_replace(stateCode, '^\\s+|\\s+$', '', 'g') AS code, min(stateName) AS stateName
             FROM state_codes GROUP BY 1) s ON e.state = s.code))
WHERE date_id IS NOT NULL GROUP BY ALL""" for k, t in _KIND_SOURCES.items()]
    + [f"""SELECT 'listen' AS kind, s.date_id, s.silver_rows, coalesce(g.rollup_rows, 0) AS rollup_rows,
       coalesce(g.rollup_count, 0) AS rollup_count
FROM (SELECT {DATE_ID} AS date_id, count(*) AS silver_rows FROM listen_events WHERE ts IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT date_id, count(DISTINCT (ts - ts % 3600000, level, city, state, stateName, gender, userAgent,
                  registration, artist_name, title, auth, song_id, year, duration, key, key_confidence, loudness,
                  song_hotttnesss, tempo)) AS rollup_rows, count(*) AS rollup_count
           FROM {GOLD_LISTEN} GROUP BY 1) g ON s.date_id = g.date_id"""])
