"""Finding stretches of a text that repeat with a period, such as looping machine output.

A run is a stretch of words in which every word equals the one `period` words before,
for the smallest such period, at least two periods long, and as long as it can be.

The words of a text are appended one by one to a suffix automaton.  Its suffix links
form a tree in which the node of a string lies below those of its suffixes, and a
link-cut tree keeps for every node where its strings ended last.  The way from a new
word's node to the root falls into a few segments that each ended last at one place
`before`; the access that recolours the way visits them all.  The deepest node of a
segment tells how many words before `end` and `before` are equal.  If these are at least
`end - before`, two equal pieces of that length stand side by side, and the run they lie
in begins where the equal words begin.  The next words report the same run until it ends.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.text_arrays import list_array

MIN_WORDS = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def runs_of(words: list[int]) -> dict[tuple[int, int], int]:
    """Every run of a sequence, whatever its length: its end by its start and period.

    Takes about n log n steps and some 60 bytes a word.
    """
    # Node 1 is the root of the automaton and 0 is no node.  A node's first way on is in
    # `word` and `target`, further ones are in `others`.
    empty = bytes(4 * (2 * len(words) + 2))
    length, link, word, target = (array("i", empty) for _ in range(4))
    others: dict[int, dict[int, int]] = {}
    # Splay trees, one for each path of nodes that ended last at the same place: `high` is
    # the side of the root, and `up` leads from a top on to the path above.  `ended` holds
    # for tops only.
    up, high, low, ended = (array("i", empty) for _ in range(4))

    def turn(x: int, p: int, g: int) -> None:
        """Put `x` in the place of its parent `p`, below `g`."""
        if high[p] == x:
            moved = high[p] = low[x]
            low[x] = p
        else:
            moved = low[p] = high[x]
            high[x] = p
        if moved:
            up[moved] = p
        if high[g] == p:
            high[g] = x
        elif low[g] == p:
            low[g] = x
        up[x] = g
        up[p] = x

    def bring_up(x: int) -> None:
        """Make `x` the top of its splay tree."""
        top = x
        while p := up[x]:
            if high[p] != x and low[p] != x:
                break
            g = up[p]
            if g and (high[g] == p or low[g] == p):
                top = g
                if (high[g] == p) == (high[p] == x):
                    turn(p, g, up[g])
                    turn(x, p, up[p])
                else:
                    turn(x, p, g)
                    turn(x, g, up[g])
            else:
                top = p
                turn(x, p, g)
        ended[x] = ended[top]

    found: dict[tuple[int, int], int] = {}
    newest = nodes = 1
    for end, w in enumerate(words, 1):
        nodes += 1
        new = nodes
        length[new] = end
        at = newest
        while at:
            if not target[at]:
                word[at], target[at] = w, new
            elif word[at] == w or (at in others and w in others[at]):
                break
            else:
                others.setdefault(at, {})[w] = new
            at = link[at]
        if not at:
            suffix = 1
        else:
            suffix = target[at] if word[at] == w else others[at][w]
            if length[suffix] != length[at] + 1:
                # Only the shorter strings of this node are suffixes: they get a node of their own above it.
                nodes += 1
                longer, suffix = suffix, nodes
                length[suffix] = length[at] + 1
                word[suffix], target[suffix], link[suffix] = word[longer], target[longer], link[longer]
                if longer in others:
                    others[suffix] = dict(others[longer])
                link[longer] = suffix
                while at:
                    if word[at] == w and target[at] == longer:
                        target[at] = suffix
                    elif at in others and others[at].get(w) == longer:
                        others[at][w] = suffix
                    else:
                        break
                    at = link[at]
                bring_up(longer)
                above = high[suffix] = high[longer]
                if above:
                    up[above] = suffix
                high[longer] = suffix
                up[suffix] = longer
        link[new] = up[new] = suffix
        newest = new

        below, x = new, suffix
        while x:
            bring_up(x)
            before = ended[x]
            cut = low[x]
            if cut:
                ended[cut] = before
            low[x] = below
            equal = length[x]
            if before and equal >= end - before:
                found[before - equal, end - before] = end
            below, x = x, up[x]
        ended[below] = end
    return found


def _repeating(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches that hold every run of at least 2 * `size` words.

    Such a run is at least two periods long, so every word of it lies in `size` words
    that occur again in the run.  Whatever lies in no such piece is cut away, until all
    pieces of a stretch occur twice in the stretch itself.
    """
    stretches, waiting = [], [(0, len(words))]
    while waiting:
        a, b = waiting.pop()
        n = b - a - size + 1
        if n <= size:
            continue
        pieces = np.zeros(n, np.uint64)
        for k in range(size):
            pieces = pieces * np.uint64(0x9E3779B97F4A7C15) + words[a + k : a + k + n]
        pieces ^= pieces >> np.uint64(32)
        in_order = np.sort(pieces)
        again = in_order[1:][in_order[1:] == in_order[:-1]]
        if not len(again):
            continue
        again = again[np.minimum(np.searchsorted(again, pieces), len(again) - 1)] == pieces
        change = np.zeros(b - a + 1, np.int64)
        change[:n] += again
        change[size : size + n] -= again
        inside = np.r_[False, np.cumsum(change[:-1]) > 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2) + a
        if len(edges) == 1 and edges[0][0] == a and edges[0][1] == b:
            stretches.append((a, b))
        else:
            waiting += [(int(s), int(e)) for s, e in edges if e - s >= 2 * size]
    return stretches


def text_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least `min_words` words, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    found = []
    for a, b in _repeating(ids, max(1, min_words // 2)):
        for (start, period), end in runs_of(ids[a:b].tolist()).items():
            if end - start >= min_words:
                found.append((a + start, end - start, period))
    return sorted(found)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by single spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """A struct of `runs` and `collapsed`, the text without what its runs repeat.

    Words are what stands between ASCII white space, and `start` counts them from 0.
    Of every run the first period stays, unless another run repeats it.  A null or empty
    text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        runs, counts, left = [], [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            own = text_runs(words, min_words)
            runs += own
            counts.append(len(own))
            left.append(_collapsed(words, own))
        numbers = np.array(runs, np.int64).reshape(-1, 3)
        values = pa.StructArray.from_arrays([pa.array(numbers[:, k]) for k in range(3)], fields=list(_RUN))
        return pa.StructArray.from_arrays(
            [list_array(values, np.array(counts, np.int64)), pa.array(left, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"],
        )

    return find(text)


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, runs and collapsed; repeated rows are treated alike, other columns left out."""
    return docs.select("doc_id", periodic_runs(F.col("text"), min_words).alias("found")).select("doc_id", "found.*")
