"""Finding benchmark passages in training documents although single words differ.

Spaced-seed hashing: a mask covers a stretch of words and ignores one of its places,
so a word replaced there does not change the hash.  Seeds of benchmark items and
documents, one at every word, are joined by hash.  Around each hit the two
texts are laid over each other and the best overlap is kept, in which a differing
word costs as much as `MISMATCH_COST` equal ones gain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.tables import BROADCAST_IDS, read_table, stored

# An overlap is contamination from this many equal words on.
MIN_EQUAL_WORDS = 13
MISMATCH_COST = 4

# 1: the word counts, 0: it may differ.  Every overlap that counts holds such a stretch.
# Before its first differing word stand more than MISMATCH_COST equal ones, or it would
# begin later.  With seven or more of them the mask fits there.  With five or six, what
# they gain over the differing word pays for no second one until two equal words follow,
# and the mask fits around the first.
MASK = "1111011"

# Seeds of the benchmark are sent to every executor up to this many, at 20 bytes each.
BROADCAST_SEEDS = 500_000


def _words(text: Column) -> Column:
    """Hashes of the words in lower case, punctuation left out."""
    return F.transform(
        F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.hash(w)
    )


def _seeds(words: Column) -> Column:
    """The hash under the mask at every place where it fits."""

    def at_place(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + k) for k, bit in enumerate(MASK) if bit == "1"))

    places = F.when(F.size(words) >= len(MASK), F.sequence(F.lit(0), F.size(words) - len(MASK)))
    return F.transform(places, at_place)


def _exploded(df: DataFrame, key: str, place: str) -> DataFrame:
    return df.select(key, F.posexplode(_seeds(F.col("words"))).alias(place, "seed"))


def _overlap(start: Column) -> Column:
    """The best overlap of `words` and `item_words` when the item begins at word `start` of the document."""
    skipped = F.greatest(-start, F.lit(0))
    size = F.least(F.size("item_words") - skipped, F.size("words") - F.greatest(start, F.lit(0)))
    equal = F.zip_with(
        F.slice("words", F.greatest(start, F.lit(0)) + 1, size),
        F.slice("item_words", skipped + 1, size),
        lambda a, b: a == b,
    )
    zero = F.lit(0)
    begin = F.struct(
        *(zero.alias(c) for c in ("at", "score", "first", "equal", "best", "best_first", "best_last", "best_equal"))
    )

    def step(s: Column, same: Column) -> Column:
        fresh = s["score"] <= 0
        score = F.greatest(s["score"], zero) + F.when(same, 1).otherwise(-MISMATCH_COST)
        first = F.when(fresh, s["at"]).otherwise(s["first"])
        count = F.when(fresh, zero).otherwise(s["equal"]) + same.cast("int")
        better = score > s["best"]
        return F.struct(
            (s["at"] + 1).alias("at"),
            score.alias("score"),
            first.alias("first"),
            count.alias("equal"),
            F.when(better, score).otherwise(s["best"]).alias("best"),
            F.when(better, first).otherwise(s["best_first"]).alias("best_first"),
            F.when(better, s["at"]).otherwise(s["best_last"]).alias("best_last"),
            F.when(better, count).otherwise(s["best_equal"]).alias("best_equal"),
        )

    offset = F.greatest(start, F.lit(0))
    return F.aggregate(
        equal,
        begin,
        step,
        lambda s: F.struct(
            s["best_equal"].alias("equal_words"),
            (s["best_last"] - s["best_first"] + 1).alias("words"),
            (offset + s["best_first"]).alias("first_word"),
        ),
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """`doc_id`, `item_id`, `first_word`, `words`, `equal_words`: the longest overlap of each document with each item.

    `words` is the overlap's length from word `first_word` (from 0) of the document on,
    `equal_words` how many of them agree.  An overlap counts from `MIN_EQUAL_WORDS` equal
    words on, or if it has all words of a shorter item.  Of items with equal words only the
    smallest id is reported.  Texts and items that are null or shorter than the mask overlap
    with nothing.  Documents that share an id are reported together; a null id is kept.
    """
    items = (
        benchmark.select(F.col(item_id).alias("item_id"), _words(F.col(text)).alias("words"))
        .where(F.size("words") >= len(MASK))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = stored(items, "benchmark-items")
    seeds = stored(_exploded(items, "item_id", "item_place"), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    places = _exploded(texts.select("doc_id", _words(F.col("text")).alias("words")), "doc_id", "place")
    # Only places are joined.  Every way to lay an item over a document is then compared once.
    laid = stored(
        places.join(seeds, "seed").select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct(),
        "benchmark-hits",
    )
    hit = laid.select(F.col("doc_id").alias("hit_id")).distinct()
    few = hit.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    held = texts.join(F.broadcast(hit) if few else hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
    held = held.select(F.col("doc_id").alias("held_id"), _words(F.col("text")).alias("words"))
    pairs = laid.join(items.withColumnRenamed("words", "item_words"), "item_id").join(
        held, F.col("doc_id").eqNullSafe(F.col("held_id"))
    )
    best = F.max(F.struct("o.equal_words", "o.words", (-F.col("o.first_word")).alias("place"))).alias("o")
    return (
        pairs.select("doc_id", "item_id", F.size("item_words").alias("size"), _overlap(F.col("start")).alias("o"))
        .where(F.col("o.equal_words") >= F.least(F.lit(MIN_EQUAL_WORDS), F.col("size")))
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            (-F.col("o.place")).cast("bigint").alias("first_word"),
            F.col("o.words").cast("bigint").alias("words"),
            F.col("o.equal_words").cast("bigint").alias("equal_words"),
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and where the passage stands."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no passage of the benchmark."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("id")).distinct()
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return row.join(found, "id", "left_anti").select("row.*")
