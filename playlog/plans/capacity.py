"""How many plays run at the same time, for planning streaming capacity.

Every play adds one at its start and takes one away at its end.  The running number is
the sum of all changes so far.  It is put together from three levels: days, the minutes
of a day, and the moments of a minute.  No level has more rows than its span has parts,
however many plays there are, so a busy day is shared by all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.functions.sqltext import DATE_ID
from playlog.functions.time import DAY_MS, MINUTE_MS, date_id, floor_to
from playlog.sources import tables

# Longer plays count as this long (over a century), which keeps their end within a bigint.
LONGEST_MS = 4e12


def running_plays(plays: DataFrame) -> DataFrame:
    """(at, running, starts): the number of plays running from each moment at which it may change, in epoch ms.

    `plays` holds `ts` and `duration` in seconds.  A play runs from `ts` up to and without
    its end.  `starts` tells whether one starts at that moment.  Each day on which a play
    starts also has its first moment.
    """
    length = F.least(F.col("duration") * 1000, F.lit(LONGEST_MS)).cast("long")
    changes = plays.select(
        F.inline(F.array(
            F.struct(F.col("ts").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("starts")),
            F.struct((F.col("ts") + length).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("starts")),
            F.struct(floor_to("ts", DAY_MS).alias("at"), F.lit(0).alias("change"), F.lit(False).alias("starts")),
        ))
    )
    moments = (changes.groupBy("at").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
               .select("at", "change", "starts", floor_to("at", MINUTE_MS).alias("minute"), floor_to("at", DAY_MS).alias("day")))
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))

    before = lambda *keys, by: F.coalesce(
        F.sum("change").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    from_days = days.select("day", before(by="day").alias("from_days"))
    from_minutes = minutes.select("day", "minute", before("day", by="minute").alias("from_minutes"))
    carried = from_minutes.join(from_days, "day").select("minute", (F.col("from_minutes") + F.col("from_days")).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    return moments.withColumn("within", within).join(carried, "minute").select(
        "at", (F.col("carried") + F.col("within")).alias("running"), "starts")


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day on which plays start: the most plays running at once, and the first moment with that many."""
    plays = tables.listen_events(spark, root).where(
        F.col("ts").isNotNull() & (F.col("duration") >= 0.001) & (F.col("duration") < float("inf"))
    ).distinct()
    running = running_plays(plays).withColumn("date_id", date_id("at"))
    peaks = running.groupBy("date_id").agg(
        F.max(F.struct("running", (-F.col("at")).alias("sooner"))).alias("peak"), F.max("starts").alias("starts"))
    # Days that plays only reach, after the last start, have no row.
    return peaks.where("starts").select(
        "date_id", F.col("peak.running").alias("peak_plays"), (-F.col("peak.sooner")).alias("peak_at"))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT ts, ts + CAST(trunc(duration * 1000) AS BIGINT) AS till
           FROM (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND duration >= 0.001 AND isfinite(duration))),
m AS (SELECT ts AS at_ms, 1 AS change FROM p UNION ALL SELECT till, -1 FROM p
      UNION ALL SELECT DISTINCT ts - ts % 86400000, 0 FROM p),
r AS (SELECT at_ms AS ts, CAST(sum(sum(change)) OVER (ORDER BY at_ms) AS BIGINT) AS running FROM m GROUP BY at_ms)
SELECT {DATE_ID} AS date_id, max(running) AS peak_plays, arg_max(ts, (running, -ts)) AS peak_at
FROM r WHERE ts - ts % 86400000 IN (SELECT ts - ts % 86400000 FROM p) GROUP BY 1"""
