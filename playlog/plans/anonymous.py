"""A play log that can be published: no listener can be singled out by personal columns.

Whether a play may keep a column depends only on its personal values and on who shares
them, so the passes run over the distinct combinations of users and values.  The log
itself is read once to find these and once to write the released plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.stats import scalar
from playlog.session import cut_lineage, maybe_broadcast, new_work_dir
from playlog.sources import tables

# Each pass blanks the last column that the pass before still kept; the last one keeps none of them.
PASSES = (
    ("level", "gender", "state", "city", "userAgent"),
    ("level", "gender", "state", "city"),
    ("level", "gender", "state"),
    ("level", "gender"),
    (),
)
PERSONAL = PASSES[0]
RELEASED = "artist string, song string, duration double, ts long, level string, gender string, state string, " \
           "city string, userAgent string, pass int"


def _null_safe_join(left: DataFrame, right: DataFrame, columns, how: str) -> DataFrame:
    """Joins on `columns`, a null being equal to a null; `right` keeps only its other columns."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(maybe_broadcast(renamed), same, how).drop(*[f"_{c}" for c in columns])


def release_passes(plays: DataFrame, k: int = 5) -> DataFrame:
    """The pass that releases each combination of personal values; withheld combinations are left out.

    A pass releases the groups of its kept columns with at least `k` users among the
    combinations not yet released.  Rows without a user belong to their group, but count for nobody.
    """
    waiting = cut_lineage(plays.select("userId", *PERSONAL).distinct())
    released = []
    for number, kept in enumerate(PASSES, 1):
        users = F.count_distinct("userId")
        if kept:
            large = waiting.groupBy(*kept).agg(users.alias("_users")).where(F.col("_users") >= k)
            marked = cut_lineage(_null_safe_join(waiting, large, kept, "left"))
            done, waiting = marked.where("_users IS NOT NULL"), marked.where("_users IS NULL").drop("_users")
        else:
            done = waiting.where(F.lit(scalar(waiting.agg(users)) >= k))
        released.append(done.select(*PERSONAL, F.lit(number).alias("pass")).distinct())
    passes = released[0]
    for more in released[1:]:
        passes = passes.unionByName(more)
    return passes


def anonymous_plays(plays: DataFrame, k: int = 5) -> DataFrame:
    """Released plays with the columns blanked that their pass doesn't keep, and the number of the `pass`."""
    marked = _null_safe_join(plays, cut_lineage(release_passes(plays, k)), PERSONAL, "inner")
    last_kept = {c: max(n for n, kept in enumerate(PASSES, 1) if c in kept) for c in PERSONAL}
    return marked.select("artist", "song", "duration", "ts",
                         *[F.when(F.col("pass") <= last_kept[c], F.col(c)).alias(c) for c in PERSONAL], "pass")


def anonymous_plays_release(spark: SparkSession, root: str) -> DataFrame:
    """The play log for publication, written to a table of its own."""
    plays = tables.listen_events(spark, root, ["userId", "artist", "song", "duration", "ts", *PERSONAL])
    table = new_work_dir(spark, "released-plays")
    anonymous_plays(plays).write.parquet(table)
    return spark.read.schema(RELEASED).parquet(table)


ANONYMOUS_PLAYS_RELEASE_SQL = """
WITH a AS (SELECT *, count(DISTINCT userId) OVER (PARTITION BY level, gender, state, city, userAgent) AS n1 FROM listen_events),
b AS (SELECT *, count(DISTINCT userId) OVER (PARTITION BY level, gender, state, city) AS n2 FROM a WHERE n1 < 5),
c AS (SELECT *, count(DISTINCT userId) OVER (PARTITION BY level, gender, state) AS n3 FROM b WHERE n2 < 5),
d AS (SELECT *, count(DISTINCT userId) OVER (PARTITION BY level, gender) AS n4 FROM c WHERE n3 < 5),
e AS (SELECT *, count(DISTINCT userId) OVER () AS n5 FROM d WHERE n4 < 5)
SELECT artist, song, duration, ts, level, gender, state, city, userAgent, 1 AS pass FROM a WHERE n1 >= 5
UNION ALL SELECT artist, song, duration, ts, level, gender, state, city, NULL, 2 FROM b WHERE n2 >= 5
UNION ALL SELECT artist, song, duration, ts, level, gender, state, NULL, NULL, 3 FROM c WHERE n3 >= 5
UNION ALL SELECT artist, song, duration, ts, level, gender, NULL, NULL, NULL, 4 FROM d WHERE n4 >= 5
UNION ALL SELECT artist, song, duration, ts, NULL, NULL, NULL, NULL, NULL, 5 FROM e WHERE n5 >= 5"""
