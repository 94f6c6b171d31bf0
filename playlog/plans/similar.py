"""Similar artists by who listens to them, from sketches of their listener sets.

Each artist's distinct listeners become one MinHash sketch of fixed size, so the
play log is read once and no listener set is held or compared whole.  The share
of equal places in two sketches estimates the Jaccard similarity of the sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import cut_lineage
from playlog.sources import tables

# Sketches agree in one of the bands with probability 1 - (1 - s^3)^42 at similarity s: 0.996 at 0.5.
BANDS = 42
BAND_HASHES = 3
MIN_SIMILARITY = 0.4


def listener_sketches(plays: DataFrame, hashes: int = BANDS * BAND_HASHES) -> DataFrame:
    """`artist`, `listeners` (distinct) and `sketch`: the smallest hash of a listener under each of `hashes` seeds.

    Rows without an artist or a listener are left out.
    """
    pairs = plays.where(F.col("artist").isNotNull() & F.col("userId").isNotNull()).select("artist", "userId").distinct()
    smallest = [F.min(F.xxhash64(F.lit(seed), "userId")) for seed in range(hashes)]
    return pairs.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"), F.array(*smallest).alias("sketch"))


def _banded(artists: DataFrame, min_similarity: float) -> DataFrame:
    """`artist`, `listeners`, `level` and one `band` key for each band of the sketch.

    Levels grow by the factor 1 / `min_similarity`: sets further apart in size than
    that can't be similar, so only artists of the same or adjacent levels meet.
    """
    bands = [
        F.xxhash64(F.lit(b), *[F.col("sketch")[b * BAND_HASHES + i] for i in range(BAND_HASHES)]) for b in range(BANDS)
    ]
    level = F.floor(F.log("listeners") / F.log(F.lit(1 / min_similarity)))
    return artists.select("artist", "listeners", level.alias("level"), F.explode(F.array(*bands)).alias("band"))


def similar_artists(plays: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of artists whose estimated listener similarity is at least `min_similarity`.

    Artists with equal sketches form a class, represented by its smallest name.  Each
    other member has one row with its representative (`same_listeners` true), and
    only representatives are compared with each other, so that thousands of artists
    heard by the same few accounts give thousands of rows, not millions.  A member
    shares all pairs of its representative.  `artist_a` < `artist_b` by code point.
    """
    sketches = cut_lineage(listener_sketches(plays))
    first = F.min(F.struct("artist", "listeners"))
    classes = cut_lineage(sketches.groupBy("sketch").agg(first.alias("first")).select("first.*", "sketch"))
    members = (
        sketches.alias("m")
        .join(classes.alias("c"), "sketch")
        .where("m.artist > c.artist")
        .select(
            F.struct("c.artist", "c.listeners").alias("a"),
            F.struct("m.artist", "m.listeners").alias("b"),
            F.lit(1.0).alias("similarity_est"),
            F.lit(True).alias("same_listeners"),
        )
    )

    banded = _banded(classes, min_similarity)
    larger = banded.select("artist", "listeners", "band", F.explode(F.array("level", F.col("level") - 1)).alias("level"))
    candidates = (
        banded.alias("s")
        .join(larger.alias("l"), ["band", "level"])
        .where("(s.listeners, s.artist) < (l.listeners, l.artist) AND s.listeners >= l.listeners * " + str(min_similarity))
        .select(F.least("s.artist", "l.artist").alias("a"), F.greatest("s.artist", "l.artist").alias("b"))
        .distinct()
    )
    side = {x: classes.select(F.col("artist").alias(x), F.struct("artist", "listeners").alias(f"{x}_row"),
                              F.col("sketch").alias(f"{x}_sketch")) for x in "ab"}
    equal = F.size(F.filter(F.zip_with("a_sketch", "b_sketch", lambda x, y: x == y), lambda same: same))
    pairs = (
        candidates.join(side["a"], "a")
        .join(side["b"], "b")
        .select(
            F.col("a_row").alias("a"),
            F.col("b_row").alias("b"),
            (equal / F.lit(float(BANDS * BAND_HASHES))).alias("similarity_est"),
            F.lit(False).alias("same_listeners"),
        )
        .where(F.col("similarity_est") >= min_similarity)
    )
    return pairs.unionByName(members).select(
        F.col("a.artist").alias("artist_a"),
        F.col("b.artist").alias("artist_b"),
        F.col("a.listeners").alias("listeners_a"),
        F.col("b.listeners").alias("listeners_b"),
        "similarity_est",
        "same_listeners",
    )


def approx_artist_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Artists with similar audiences, for related-artist pages."""
    return similar_artists(tables.listen_events(spark, root, ["artist", "userId"]))


# Exact similarity of every pair of artists that share a listener; feasible on small logs only.
ARTIST_SIMILARITY_EXACT_SQL = """
WITH l AS (SELECT DISTINCT artist, userId FROM listen_events WHERE artist IS NOT NULL AND userId IS NOT NULL),
n AS (SELECT artist, count(*) AS c FROM l GROUP BY 1),
s AS (SELECT a.artist AS p, b.artist AS q, count(*) AS shared
      FROM l a JOIN l b ON a.userId = b.userId AND a.artist < b.artist GROUP BY ALL)
SELECT p, q, shared / (x.c + y.c - shared) AS similarity FROM s JOIN n x ON x.artist = p JOIN n y ON y.artist = q"""
