"""Documents that share nearly all their word shingles, joined exactly and grouped into components.

A document's set holds its distinct shingles, runs of a few words.  Two documents
link when their sets' Jaccard similarity reaches a bound.  The join is a grouped
prefix join:

1. Each document keeps only its shingles below a hash bound.  The bound is the same
   for all, so a shingle below it that no other document keeps is in no other
   document.  A document with more of those than it may have alone in any link
   leaves here; all others stay, short ones with few shingles below the bound too.
2. All shingles of the rest are ordered rarest first.  Linked documents share a
   shingle among the first of that order, their prefixes: as many as a document may
   have alone in a link, and one more.
3. Documents with the same set are one from the start.  Those with the same size
   and prefix form a group, and groups are compared instead of documents.
4. Each member of a group is first compared with the group's first document and
   with the most central document of the shingles it holds, the one with the fewest
   rarer shingles.  That joins large families of copies by two comparisons a member.
5. Only groups that are still in different components are then compared pair by
   pair, expanded to their members.  Two members that were compared with the same
   central document are told apart by the shingles in which each differs from it;
   the others by their texts.

Every comparison counts whole sets, so the order of work and the
hash choices affect the cost but not the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from playlog.llm.components import connected_components
from playlog.llm.tables import keep_ids, read_table, stored
from playlog.llm.text_arrays import WORDS, hashed_tokens, list_array, mix

# Size and two checksums of a set's hashes: equal sets have equal keys.
SET_KEY = ["n_shingles", "sum_a", "sum_b"]

_SKETCH = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("sum_a", T.LongType())
    .add("sum_b", T.LongType())
    .add("lowest", T.ArrayType(T.LongType()))
)


@dataclass(frozen=True)
class LinkRule:
    """Sets of shingles of `words` words link from a Jaccard similarity of `part` / `whole` on.

    All bounds are in whole numbers, so none is off by a rounding error.  They take
    numbers as well as columns.
    """

    words: int
    part: int
    whole: int

    @classmethod
    def of(cls, words: int, similarity: float) -> LinkRule:
        share = Fraction(str(similarity))
        if words < 1 or not 0 < share <= 1:
            raise ValueError(f"no rule for shingles of {words} words and a similarity of {similarity}")
        return cls(words, share.numerator, share.denominator)

    def bound(self) -> np.uint64:
        """Hashes below it are enough of a set to tell most documents without links by.

        That is the share a set may have alone, and some more because the number of
        hashes below a bound scatters.
        """
        alone = 1 - self.part / self.whole
        return np.uint64(min(1.0, alone + alone**0.5 / 4) * 2**63)

    def may_lack(self, count, size):
        """Whether a set that links to one of `size` shingles may lack `count` of them."""
        return self.whole * count <= (self.whole - self.part) * size

    def links(self, both, size_a, size_b):
        """Whether sets with `both` common shingles link."""
        return self.whole * both >= self.part * (size_a + size_b - both)

    def near(self, different, sizes):
        """The same in terms of the shingles that only one set has and the sum of both sets' sizes."""
        return (self.whole + self.part) * different <= (self.whole - self.part) * sizes

    def may_link(self, size_a: str, place_a: str, size_b: str, place_b: str) -> Column:
        """False where sizes or the shingles before a first common one already rule a link out."""
        a, b, i, j = (F.col(c) for c in (size_a, size_b, place_a, place_b))
        return (self.whole * F.least(a, b) >= self.part * F.greatest(a, b)) & (
            self.part * (i + j) <= (self.whole - self.part) * F.least(a - i, b - j)
        )


def _word_sets(n: int, words: np.ndarray, rows: np.ndarray, length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the shingles of `length` words in each of `n` rows, below 2**63."""
    factors = [np.uint64(2 * k + 0x51ED270B7A4F3C01) for k in range(length)]
    size = max(0, len(words) - length + 1)
    shingles = mix(sum((words[k : k + size] * f for k, f in enumerate(factors)), np.zeros(size, np.uint64)))
    shingles >>= np.uint64(1)
    first = np.searchsorted(rows, np.arange(n + 1))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(shingles[a : b - length + 1]))
        elif b > a:  # the whole short sequence is one shingle; its length keeps it apart from others
            whole = np.zeros(1, np.uint64) + np.uint64(b - a)
            for k in range(a, b):
                whole = mix(whole * factors[0] + words[k])
            sets.append(whole >> np.uint64(1))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    return [own for found in hashed_tokens(texts, WORDS) for own in _word_sets(*found, length)]


def _hash_lists(sets: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    return list_array(pa.array(flat), np.array([len(own) for own in sets], np.int64))


def _sketch(text: Column, rule: LinkRule) -> Column:
    """Size, checksums and lowest hashes of a text's set."""
    bound = rule.bound()

    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sums, others, kept = [], [], [], []
        for found in hashed_tokens(texts, WORDS):
            for own in _word_sets(*found, rule.words):
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                others.append(mix(own).sum(dtype=np.uint64))
                kept.append(own[: np.searchsorted(own, bound)].copy())  # a view would keep the whole set
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(np.array(sums, np.uint64).view(np.int64)),
            pa.array(np.array(others, np.uint64).view(np.int64)),
            _hash_lists(kept),
        ]
        return pa.StructArray.from_arrays(columns, names=_SKETCH.names)

    return sketch(text)


def _whole_set(text: Column, rule: LinkRule) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def whole_set(texts: pa.Array) -> pa.Array:
        return _hash_lists(_sets(texts, rule.words))

    return whole_set(text)


def _linked(left: str, right: str, rule: LinkRule) -> Column:
    """Whether the whole sets of two texts link."""

    @F.arrow_udf(T.BooleanType())
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(_sets(left, rule.words), _sets(right, rule.words)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both > 0 and rule.links(both, len(a), len(b)))
        return pa.array(found, pa.bool_())

    return linked(left, right)


def _difference(left: str, right: str, rule: LinkRule) -> Column:
    """The shingles that only one of two texts has."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def difference(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_sets(left, rule.words), _sets(right, rule.words))
        return _hash_lists([np.setxor1d(a, b, assume_unique=True) for a, b in pairs])

    return difference(left, right)


def shingle_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for every row of `docs`.

    Documents link whose sets of shingles of `shingle_words` words have a Jaccard
    similarity of at least `similarity`.

    `component_id` is the smallest id that a chain of links reaches, the row's own
    included.  A null or wordless text has no shingles and no links.  Rows that
    repeat an id and text get the same result each; where an id repeats with other
    text, one of its texts is compared with other documents' and the others only
    link to equal ones.  A row with a null id links to nothing.  Other columns are
    not read.
    """
    rule = LinkRule.of(shingle_words, similarity)
    sketches = stored(
        docs.select(F.col(doc_id).alias("id"), _sketch(F.col(text), rule).alias("s")).select("id", "s.*"), "shingle-sketches"
    )
    classes = (
        sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*SET_KEY).agg(F.min("id").alias("first_id"))
    )
    links = _links(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), sketches, classes, rule)
    components = connected_components(links)
    named = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *SET_KEY, F.coalesce("component", "first_id").alias("component")
    )
    return sketches.join(named, SET_KEY, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def _links(docs: DataFrame, sketches: DataFrame, classes: DataFrame, rule: LinkRule) -> DataFrame:
    """Links (src, dst) whose components are those of all links between different sets."""
    prefixes, texts = _prefixes(docs, sketches, classes, rule)
    groups = stored(
        prefixes.groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("prefix"))
        .select("id", "n_shingles", F.xxhash64("prefix").alias("a"), F.xxhash64(F.lit(1), "prefix").alias("b"))
        .withColumn("group", F.min("id").over(Window.partitionBy("n_shingles", "a", "b")))
        .select("id", "group", "n_shingles"),
        "shingle-groups",
    )
    heads = stored(prefixes.join(groups.where(F.col("id") == F.col("group")).select("id"), "id", "left_semi"), "group-prefixes")

    # First round: every member against the most central group that its own shares a prefix shingle with.
    # Members of a group can differ from each other by more than from the text they all come from.
    central = heads.groupBy("shingle").agg(
        F.min(F.struct("place", "id", "n_shingles")).alias("c"), F.count("*").alias("groups")
    )
    nearest = (
        heads.join(central.where("groups > 1"), "shingle")
        .where(F.col("id") != F.col("c.id"))
        .where(rule.may_link("n_shingles", "place", "c.n_shingles", "c.place"))
        .groupBy(F.col("id").alias("group"))
        .agg(F.min(F.struct("c.place", "c.id", "c.n_shingles")).alias("c"))
        .join(groups, "group")
        .select(F.col("id").alias("src"), F.col("c.id").alias("dst"), (F.col("n_shingles") + F.col("c.n_shingles")).alias("sizes"))
    )
    compared = stored(
        _with_texts(nearest, texts).select("src", "dst", "sizes", _difference("left", "right", rule).alias("change")), "central-pairs"
    )
    near = compared.where(rule.near(F.size("change"), F.col("sizes"))).select("src", "dst")
    own_head = groups.where(F.col("id") != F.col("group")).select(F.col("id").alias("src"), F.col("group").alias("dst"))
    found = near.unionByName(stored(_verified(own_head, texts, rule), "head-links"))

    # Second round: what is still apart, group pair by group pair and then member by member.
    members = (
        groups.join(connected_components(found).withColumnRenamed("node", "id"), "id", "left")
        .join(compared.select(F.col("src").alias("id"), F.col("dst").alias("centre"), "change"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    members = stored(members, "group-members")
    spread = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    heads = heads.join(spread.withColumnRenamed("group", "id"), "id")
    apart = heads.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h")
    heads = heads.join(apart.select("shingle"), "shingle", "left_semi")
    one, two = heads.alias("one"), heads.alias("two")
    pairs = (
        one.join(two, F.col("one.shingle") == F.col("two.shingle"))
        .where("one.id < two.id AND NOT (one.low = two.high AND one.high = two.low)")
        .where(rule.may_link("one.n_shingles", "one.place", "two.n_shingles", "two.place"))
        .select(F.col("one.id").alias("left_group"), F.col("two.id").alias("right_group"))
        .distinct()
    )
    mixed = spread.where("low != high").select(F.col("group").alias("left_group"), F.col("group").alias("right_group"))
    side = lambda name: members.select(*(F.col(c).alias(f"{name}_{c}") for c in members.columns))
    expanded = (
        pairs.unionByName(mixed)
        .join(side("left"), "left_group")
        .join(side("right"), "right_group")
        .where("left_component != right_component AND (left_group != right_group OR left_id < right_id)")
        .where(_may_be_near(rule))
        .select(F.col("left_id").alias("src"), F.col("right_id").alias("dst"))
    )
    return found.unionByName(stored(_verified(expanded, texts, rule), "member-links"))


def _may_be_near(rule: LinkRule) -> Column:
    """False where the changes of two members from the same central document show that they don't link.

    What only one of two sets has is what only one of their changes has.
    """
    left, right = F.col("left_change"), F.col("right_change")
    different = F.size(left) + F.size(right) - 2 * F.size(F.array_intersect(left, right))
    sizes = F.col("left_n_shingles") + F.col("right_n_shingles")
    # Their lengths alone settle most pairs, without a look at the shingles.
    near = rule.near(F.abs(F.size(left) - F.size(right)), sizes) & rule.near(different, sizes)
    return F.when(F.col("left_centre") == F.col("right_centre"), near).otherwise(True)


def _prefixes(
    docs: DataFrame, sketches: DataFrame, classes: DataFrame, rule: LinkRule
) -> tuple[DataFrame, DataFrame]:
    """Prefix shingles (id, n_shingles, shingle, place) of the documents that may link, and their texts."""
    kept = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    shingles = kept.select("id", F.explode("lowest").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = shingles.join(common, "shingle").groupBy("id").agg(F.count("*").alias("shared"))
    sizes = kept.select("id", "n_shingles", "sum_a", "sum_b", F.size("lowest").alias("kept"))
    possible = (
        sizes.join(shared, "id", "left")
        .where(rule.may_lack(F.col("kept") - F.coalesce("shared", F.lit(0)), F.col("n_shingles")))
        .join(classes.withColumnRenamed("first_id", "id"), ["id", *SET_KEY], "left_semi")
        .select("id")
        .distinct()
    )
    possible = stored(possible, "link-candidates")
    texts = stored(
        keep_ids(docs, possible, "id").groupBy("id").agg(F.min("text").alias("text")), "candidate-texts"
    )
    # The few that are left are ordered by all their shingles, which tells them apart best.
    rows = texts.select("id", _whole_set(F.col("text"), rule).alias("own")).select(
        "id", F.size("own").cast("bigint").alias("n_shingles"), F.explode("own").alias("shingle")
    )
    rows = stored(rows, "candidate-shingles")
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("frequency")), "shingle")
    rarest_first = Window.partitionBy("id").orderBy("frequency", "shingle")
    prefixes = (
        rows.withColumn("place", F.row_number().over(rarest_first) - 1)
        .where(rule.may_lack(F.col("place"), F.col("n_shingles")) & (F.col("frequency") > 1))
        .select("id", "n_shingles", "shingle", "place")
    )
    return stored(prefixes, "shingle-prefixes"), texts


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `pairs` (src, dst, ...) with both texts as `left` and `right`."""
    return pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("left")), "src").join(
        texts.select(F.col("id").alias("dst"), F.col("text").alias("right")), "dst"
    )


def _verified(pairs: DataFrame, texts: DataFrame, rule: LinkRule) -> DataFrame:
    """The pairs (src, dst) that link."""
    return _with_texts(pairs, texts).where(_linked("left", "right", rule)).select("src", "dst")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-equal documents for every document of the corpus."""
    return shingle_components(read_table(spark, folder, "documents"), shingle_words=3, similarity=0.9)


def first_of_each_component(spark: SparkSession, docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The rows of `docs` without near copies: of each component the document with the smallest id stays."""
    components = shingle_components(docs, shingle_words=shingle_words, similarity=similarity)
    dropped = components.where("doc_id != component_id").select("doc_id").distinct()
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return row.join(dropped.withColumnRenamed("doc_id", "id"), "id", "left_anti").select("row.*")
