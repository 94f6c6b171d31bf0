"""Mining hard negatives: for a query vector and a good match, others that score nearly as well.

Anchors, the query vectors, are joined into spanning trees of near neighbours.  A row's
score at an anchor differs from that at the tree's parent by at most the length of the
edge times the row's norm.  Going down a tree, only rows whose range of possible scores
meets the window looked for are scored again.

Rows are dealt into blocks; every block meets all anchors, one after another, and hands
on the few best rows of each.  No pair of rows is ever written.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.llm.tables import stored

# Rows that a task holds at once, and anchors in a tree.
BLOCK_ROWS = 50_000
TREE_ANCHORS = 1_000

# Larger components and scores count as this.
_LARGEST = 2.0**62

_TREE = "tree int, place int, parent int, last boolean, edge double, id bigint, label bigint, vector array<double>"


def _matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """Whole numbers floor(scale * x), a row for each vector; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    numbers = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(numbers, -_LARGEST, _LARGEST)
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, bool, float]]:
    """A shortest tree that joins all points, as (point, place of its parent, whether it is the last child, edge length).

    Parents come before their children and the largest branch comes last, so that a walk
    has to remember no more than log2(n) parents at a time.
    """
    n = len(points)
    near, distance = np.zeros(n, int), np.full(n, np.inf)
    out, parent, added = np.ones(n, bool), np.full(n, -1), [0]
    squares = (points * points).sum(1)
    out[0] = False
    while len(added) < n:
        newest = added[-1]
        to_newest = np.maximum(squares + squares[newest] - 2 * (points @ points[newest]), 0)
        closer = to_newest < distance
        distance[closer], near[closer] = to_newest[closer], newest
        added.append(int(np.argmin(np.where(out, distance, np.inf))))
        parent[added[-1]], out[added[-1]] = near[added[-1]], False
    size = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for point in reversed(added[1:]):
        size[parent[point]] += size[point]
        children[parent[point]].append(point)
    walk, waiting = [], [(0, -1, True)]
    while waiting:
        point, above, last = waiting.pop()
        edge = 0.0 if above < 0 else float(np.linalg.norm(points[point] - points[parent[point]]))
        place = len(walk)
        walk.append((point, above, last, edge))
        # The largest branch lies at the bottom of the pile.
        for k, child in enumerate(sorted(children[point], key=lambda c: -size[c])):
            waiting.append((child, place, k == 0))
    return walk


def _trees(anchors: DataFrame, n: int, scale: float) -> DataFrame:
    def plant(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points = _matrix(rows.column("vector").combine_chunks(), scale)
        walk = spanning_tree(points)
        order = [step[0] for step in walk]
        return pa.table(
            {
                "tree": pa.array([key[0].as_py()] * len(walk), pa.int32()),
                "place": pa.array(range(len(walk)), pa.int32()),
                "parent": pa.array([step[1] for step in walk], pa.int32()),
                "last": [step[2] for step in walk],
                "edge": [step[3] for step in walk],
                "id": rows.column("id").take(order),
                "label": rows.column("label").take(order),
                "vector": rows.column("vector").take(order),
            }
        )

    trees = max(1, -(-n // TREE_ANCHORS))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least")).select("id", "least.*")
    return anchors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).groupBy("tree").applyInArrow(plant, _TREE)


class _Block:
    """Rows of one block, with the range of every row's score at the anchors passed on the way down."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # A little more than the norm, so that rounding never narrows a range.
        self.norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9) + 1e-6
        self.held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scores(
        self, place: int, parent: int, last: bool, edge: float, vector: np.ndarray,
        wanted: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers that `wanted` picks by their lowest and highest possible scores, and their scores."""
        width = min(len(vector), self.vectors.shape[1])
        # What came after the parent were other branches, which are done with.
        self.held = {k: v for k, v in self.held.items() if k <= parent}
        if parent < 0:
            middle, slack = self.vectors[:, :width] @ vector[:width], np.zeros(len(self.ids))
        else:
            middle, slack = self.held.pop(parent) if last else self.held[parent]
            slack = slack + edge * self.norms
            if not last:
                middle = middle.copy()
        rows = np.flatnonzero(wanted(np.minimum(middle - slack, _LARGEST), np.minimum(middle + slack, _LARGEST)))
        if parent >= 0:
            if 4 * len(rows) > len(self.ids):  # cheaper than picking rows out
                middle, slack = self.vectors[:, :width] @ vector[:width], np.zeros(len(self.ids))
            else:
                middle[rows] = self.vectors[rows, :width] @ vector[:width]
                slack[rows] = 0
        self.held[place] = middle, slack
        return rows, np.clip(middle[rows], -_LARGEST, _LARGEST)


def _best_positives(block: _Block, anchor: dict, vector: np.ndarray, count: int) -> Iterator[tuple]:
    same = (block.labels == anchor["label"]) & (block.ids != anchor["id"])

    def may_be_best(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        sure = lowest[same]
        if len(sure) <= count:
            return same
        return same & (highest >= np.partition(sure, -count)[-count])

    rows, scores = block.scores(*(anchor[k] for k in ("place", "parent", "last", "edge")), vector, may_be_best)
    for k in np.argsort(-scores, kind="stable")[:count]:
        yield anchor["id"], int(scores[k]), int(block.ids[rows[k]])


def _best_negatives(block: _Block, anchor: dict, vector: np.ndarray, count: int, least: int) -> Iterator[tuple]:
    positives = [(p["score"], p["id"]) for p in anchor["positives"] or ()]
    others = block.labels != anchor["label"]
    low, high = min((least * p / 100 for p, _ in positives), default=np.inf), max((p for p, _ in positives), default=-np.inf)
    in_reach = lambda lowest, highest: others & (highest >= low) & (lowest <= high)
    rows, scores = block.scores(*(anchor[k] for k in ("place", "parent", "last", "edge")), vector, in_reach)
    order = np.argsort(-scores, kind="stable")
    rows, scores = rows[order], scores[order]
    for positive, positive_id in positives:
        first = np.searchsorted(-scores, -positive)
        for k in range(first, min(first + count, len(rows))):
            if 100 * scores[k] < least * positive:
                break
            yield anchor["id"], positive, positive_id, int(scores[k]), int(block.ids[rows[k]])


def _meet(
    rows: DataFrame, anchors: DataFrame, blocks: int, scale: float,
    best: Callable[[_Block, dict, np.ndarray], Iterator[tuple]], columns: str,
) -> DataFrame:
    """What `best` finds for every anchor in every block of rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, block = None, [], None
        for batch in batches:
            number, is_anchor = batch.column("block").to_numpy(), batch.column("tree").to_numpy() >= 0
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for a, b in itertools.pairwise([0, *cuts.tolist(), len(batch)]):
                part = batch.slice(a, b - a)
                if number[a] != current:
                    current, waiting, block = number[a], [], None
                vectors = _matrix(part.column("vector"), scale)
                if not is_anchor[a]:
                    waiting.append((part.column("id").to_numpy(), part.column("label").to_numpy(), vectors))
                    continue
                if block is None:
                    block = _block(waiting)
                    waiting = []
                if block is None:
                    continue
                found = [
                    row
                    for anchor, vector in zip(part.drop_columns(["vector"]).to_pylist(), vectors)
                    for row in best(block, anchor, vector)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    names = [c.split()[0] for c in columns.split(", ")]
    copies = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    own = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("tree", F.lit(-1))
    return (
        own.unionByName(copies, allowMissingColumns=True)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", "tree", "place", "id", "label", "vector")
        .mapInArrow(search, columns)
    )


def _block(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> _Block | None:
    if not parts:
        return None
    width = max(vectors.shape[1] for *_, vectors in parts)
    ids, labels = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for *_, v in parts])
    first = np.r_[True, ids[1:] != ids[:-1]]
    return _Block(ids[first], labels[first], vectors[first])


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for the anchors among `rows` (id, vector, label).

    A score is the inner product of two vectors whose components x count as
    floor(scale * x), which makes it a whole number that is exact up to 2**53.  An
    anchor's positives are the `positives` best other rows of its label.  For each, the
    `negatives` best rows of other labels follow that score no more than the positive and
    at least `least` hundredths of it; equal scores go by the smaller id.

    Rows with a null id, label, vector or component, or a component that is not finite,
    take no part.  Of rows that repeat an id the one with the smallest label and vector
    counts.  Shorter vectors count as ending in zeros.  Other columns are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False))
    rows = rows.withColumn("is_anchor", is_anchor).where(usable).select(
        F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"), "is_anchor"
    )
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    spark = rows.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK_ROWS))
    trees = stored(_trees(rows.where("is_anchor").drop("is_anchor"), n_anchors, scale), "anchor-trees")
    rows = rows.drop("is_anchor")

    found = _meet(
        rows, trees, blocks, scale, lambda *at: _best_positives(*at, positives), "anchor_id bigint, score bigint, id bigint"
    )
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= positives)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    # Anchors without positives stay in the trees, as others hang below them.
    looking = trees.join(windows, "id", "left")

    found = _meet(
        rows, looking, blocks, scale, lambda *at: _best_negatives(*at, negatives, least),
        "anchor_id bigint, positive_score bigint, positive_id bigint, negative_score bigint, negative_id bigint",
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
