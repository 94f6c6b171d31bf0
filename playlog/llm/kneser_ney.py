"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs of neighbouring words in the training texts.  The counts
are stored as sorted arrays of hashes in the shared work folder, split by hash range,
and every Python worker maps these files into memory: it reads only the pages it looks
at, and the machine's page cache holds them once for all its workers.

Words are runs of anything but white space, with A-Z lowered.  Every text ends with an
end token, and the first token follows a start mark that is never counted itself.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.tables import crc_fold, read_table
from playlog.llm.text_arrays import WORDS, span_hashes, text_pieces, tokens
from playlog.session import new_work_dir

# Texts of the training rows per part of the model; a part is put together by one task.
PART_BYTES = 8 << 20
# Tokens that a task counts before it hands the sums on.
COUNTED_AT_ONCE = 1 << 22
# Tokens that are looked up in the model together.  Every lookup visits all parts of the
# model, and a large model has thousands.
LOOKED_UP_AT_ONCE = 1 << 20

_START, _END = np.uint64(1), np.uint64(2)
# Spreads ids over all 64 bits; the inverse brings them back.
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)
# What a pair adds to the counts of its words: its first word has one more follower seen
# 1, 2, 3, 4 or more times, and its second word follows one more word.
_FOLLOWERS, _FOLLOWS, _KINDS = slice(0, 5), 5, 6

_PARTIAL = "part int, keys binary, counts binary"


def _token_pairs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, previous, token) hashes of every token, its end tokens included, one chunk of text at a time."""
    last = _START
    for first, bounds, data, begun, goes_on in text_pieces(texts):
        starts, ends, rows = tokens(data, bounds, WORDS)
        # Every row is a start mark, its words and an end token.
        n = len(bounds) - 1
        line = np.empty(len(starts) + 2 * n, np.uint64)
        line[np.arange(len(starts)) + 2 * rows + 1] = span_hashes(data, starts, ends)
        opens = np.searchsorted(rows, np.arange(n)) + 2 * np.arange(n)
        line[opens] = _START
        line[np.r_[opens[1:], len(line)] - 1] = _END
        if begun:
            line[0] = last
        if goes_on:
            line = line[:-1]
            last = line[-1]
        at = np.ones(len(line), bool)
        at[opens] = False
        at = np.flatnonzero(at)
        yield first + np.searchsorted(opens, at, "right") - 1, line[at - 1], line[at]


def _joined(pieces: Iterator[tuple[np.ndarray, ...]], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The same tokens in fewer pieces, each of `size` tokens or more but the last one."""
    waiting, n = [], 0
    for piece in pieces:
        waiting.append(piece)
        n += len(piece[-1])
        if n >= size:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, n = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[new], np.add.reduceat(counts, new)


def _in_parts(keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys and their counts, a row for each part of the key range."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    cuts = np.r_[0, cuts, len(keys)]
    filled = np.flatnonzero(cuts[1:] > cuts[:-1])
    small = counts.astype(np.uint32) if not len(counts) or counts.max() < 1 << 32 else counts
    for part in filled:
        own = slice(cuts[part], cuts[part + 1])
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "keys": [keys[own].tobytes()], "counts": [small[own].tobytes()]}
        )


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and summed counts of all rows of one part."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows.column("keys")]
    counts = [
        np.frombuffer(c.as_py(), np.uint32 if len(c.as_py()) < 8 * len(k) else np.int64).astype(np.int64)
        for k, c in zip(keys, rows.column("counts"))
    ]
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _counter(keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], bits: int):
    """A function for mapInArrow that counts the keys of all tokens of a column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for _, before, token in _joined(_token_pairs(batch.column("text")), LOOKED_UP_AT_ONCE):
                waiting.append(keys_of(before, token))
                n += len(token)
                if n >= COUNTED_AT_ONCE:
                    yield from _in_parts(*np.unique(np.concatenate(waiting), return_counts=True), bits)
                    waiting, n = [], 0
        if waiting:
            yield from _in_parts(*np.unique(np.concatenate(waiting), return_counts=True), bits)

    return count


# Each file holds columns of these types, one after another.
_FILES = {
    "words": (np.dtype(np.uint64), np.dtype(np.int64)),
    "pairs": (np.dtype(np.uint64), np.dtype(np.float32)),
    "neighbours": (np.dtype((np.uint32, _KINDS)),),
}


def _save(folder: str, name: str, part: int, *columns: np.ndarray) -> None:
    """Write columns of one length; a repeated task writes the same file again, and readers never see half of it."""
    path = f"{folder}/{name}-{part}"
    mine = f"{path}.{uuid.uuid4().hex}"
    with open(mine, "wb") as f:
        for values, kind in zip(columns, _FILES[name]):
            f.write(np.ascontiguousarray(values, kind.base).data)
    os.replace(mine, path)


@functools.lru_cache(maxsize=4096)
def _mapped(folder: str, name: str, part: int) -> tuple[np.ndarray, ...] | None:
    """The columns of a part, or None if it has no rows; only finished parts are read, so that stays true."""
    try:
        data = np.memmap(f"{folder}/{name}-{part}", np.uint8, "r")
    except FileNotFoundError:
        return None
    # Plain arrays are quicker to take pieces of than mapped ones.
    data = np.asarray(data)
    sizes = [kind.itemsize for kind in _FILES[name]]
    rows = len(data) // sum(sizes)
    cuts = np.cumsum([0, *sizes]) * rows
    return tuple(
        data[a:b].view(kind.base).reshape(rows, *kind.shape) for a, b, kind in zip(cuts, cuts[1:], _FILES[name])
    )


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals that go with them."""

    folder: str
    bits: int
    # Id of the first word of each part of the vocabulary, then the number of words.
    first_ids: tuple[int, ...]
    n_tokens: int
    n_texts: int
    # Discounts of pairs and of words seen 1, 2 and 3 or more times.
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    n_pairs: int = 0
    # Share of the words' probability that goes to all words alike, unknown ones included.
    shared: float = 1.0

    @property
    def n_words(self) -> int:
        return self.first_ids[-1]

    def _by_part(self, keys: np.ndarray, name: str):
        """For sorted keys: each part's slice of them, where its keys are and whether they are there, and their counts."""
        parts = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]), len(parts)] if len(parts) else [0]
        for first, last in zip(cuts, cuts[1:]):
            part = int(parts[first])
            columns = _mapped(self.folder, name, part)
            if columns:
                stored, counts = columns
                own = slice(first, last)
                at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
                yield part, own, at, stored[at] == keys[own], counts[at]

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of sorted word hashes; an unknown word has the id `n_words` + 1 and count 0."""
        ids = np.full(len(hashes), self.n_words + 1, np.int64)
        counts = np.zeros(len(hashes), np.int64)
        for part, own, at, found, stored in self._by_part(hashes, "words"):
            ids[own] = np.where(found, self.first_ids[part] + at, self.n_words + 1)
            counts[own] = np.where(found, stored, 0)
        start = hashes == _START
        ids[start], counts[start] = self.n_words, self.n_texts
        return ids, counts

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """Counts of sorted pair keys."""
        counts = np.zeros(len(keys))
        for _, own, _, found, stored in self._by_part(keys, "pairs"):
            counts[own] = np.where(found, stored, 0)
        return counts

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """What was counted of the neighbours of the words with these ids, a row of `_KINDS` numbers each."""
        out = np.zeros((len(ids), _KINDS))
        order = np.argsort(ids)
        # The start mark, whose id is the number of words, belongs to the last part.
        ends = [*self.first_ids[1:-1], self.n_words + 1]
        cuts = np.searchsorted(ids[order], [0, *ends])
        for part in np.flatnonzero(cuts[1:] > cuts[:-1]):
            columns = _mapped(self.folder, "neighbours", int(part))
            if columns:
                own = order[cuts[part] : cuts[part + 1]]
                out[own] = columns[0][ids[own] - self.first_ids[part]]
        return out


def _pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32) | token.astype(np.uint64)) * np.uint64(_SPREAD)


def _discounts(seen: np.ndarray) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and 3 or more, from how many things were seen 1, 2, 3 and 4 times."""
    n1, n2 = seen[:2]
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    estimate = lambda k: k - (k + 1) * y * seen[k] / seen[k - 1] if seen[k - 1] and seen[k] else 0.5 * k
    return tuple(min(max(estimate(k), 0.0), float(k)) for k in (1, 2, 3))


def _shared_folder(spark: SparkSession) -> str:
    """A new folder for the model, as a path that every machine mounts."""
    url = urlsplit(new_work_dir(spark, "word-pairs"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory: mount the shared folder, {url.scheme}: is no path")
    os.makedirs(url.path)
    return url.path


def train(texts: DataFrame) -> Model:
    """A model of all rows of `texts` (text); a null text is an empty one, and repeated rows count each time.

    Without any row, every token of a scored text is equally likely.
    """
    spark = texts.sparkSession
    texts = texts.select("text")
    folder = _shared_folder(spark)
    size, n_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    bits = max(3, math.ceil(math.log2(size / PART_BYTES + 1)))

    def save_words(key: tuple, rows: pa.Table) -> pa.Table:
        words, counts = _merged(rows)
        part = key[0].as_py()
        _save(folder, "words", part, words, counts)
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(words)], "tokens": [int(counts.sum())]})

    counted = texts.mapInArrow(_counter(lambda before, token: token, bits), _PARTIAL)
    sizes = counted.groupBy("part").applyInArrow(save_words, "part int, words bigint, tokens bigint").collect()
    per_part = np.zeros(1 << bits, np.int64)
    for row in sizes:
        per_part[row.part] = row.words
    model = Model(
        folder, bits, tuple(np.r_[0, np.cumsum(per_part)].tolist()), sum(row.tokens for row in sizes), n_texts
    )
    assert model.n_words < (1 << 32) - 2, "word ids have 32 bits"

    def keys_of(before: np.ndarray, token: np.ndarray) -> np.ndarray:
        known, at = np.unique(np.concatenate([before, token]), return_inverse=True)
        ids = model.words(known)[0][at]
        return _pair_keys(ids[: len(before)], ids[len(before) :])

    def save_pairs(key: tuple, rows: pa.Table) -> pa.Table:
        pairs, counts = _merged(rows)
        part = key[0].as_py()
        _save(folder, "pairs", part, pairs, counts)
        ids = pairs * np.uint64(_GATHER)
        before, token = (ids >> np.uint64(32)).astype(np.int64), (ids & np.uint64(0xFFFFFFFF)).astype(np.int64)
        events = np.concatenate([before * _KINDS + np.minimum(counts, 5) - 1, token * _KINDS + _FOLLOWS])
        events, counts = np.unique(events, return_counts=True)
        cuts = np.searchsorted(events, np.array(model.first_ids[1:-1]) * _KINDS)
        cuts = np.r_[0, cuts, len(events)]
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        return pa.table(
            {
                "part": pa.array(filled, pa.int32()),
                "keys": [events[cuts[p] : cuts[p + 1]].astype(np.uint64).tobytes() for p in filled],
                "counts": [counts[cuts[p] : cuts[p + 1]].astype(np.uint32).tobytes() for p in filled],
            }
        )

    def save_neighbours(key: tuple, rows: pa.Table) -> pa.Table:
        events, counts = _merged(rows)
        part = key[0].as_py()
        # The last part has a row more, for the start mark.
        n = model.first_ids[part + 1] - model.first_ids[part] + (part == (1 << bits) - 1)
        table = np.zeros(n * _KINDS, np.uint32)
        table[events.astype(np.int64) - model.first_ids[part] * _KINDS] = counts
        table = table.reshape(n, _KINDS)
        _save(folder, "neighbours", part, table)
        follows = np.bincount(np.minimum(table[:, _FOLLOWS], 5), minlength=6)[1:]
        return pa.table({"pairs": [table[:, _FOLLOWERS].sum(0, dtype=np.int64).tolist()], "words": [follows.tolist()]})

    counted = texts.mapInArrow(_counter(keys_of, bits), _PARTIAL).groupBy("part").applyInArrow(save_pairs, _PARTIAL)
    seen = counted.groupBy("part").applyInArrow(save_neighbours, "pairs array<bigint>, words array<bigint>").collect()
    pairs = np.sum([row.pairs for row in seen], 0) if seen else np.zeros(5)
    words = np.sum([row.words for row in seen], 0) if seen else np.zeros(5)
    n_pairs = int(pairs.sum())
    word_discounts = _discounts(words)
    kept_back = np.dot(word_discounts, [words[0], words[1], words[2:].sum()])
    return Model(
        folder, bits, model.first_ids, model.n_tokens, n_texts, _discounts(pairs), word_discounts,
        n_pairs, float(kept_back / n_pairs) if n_pairs else 1.0,
    )


def _discounted(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)], 0)


def _log10_probabilities(model: Model, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(token | before) for every token, and the tokens' own counts."""
    distinct, at = np.unique(np.concatenate([before, token]), return_inverse=True)
    ids, counts = model.words(distinct)
    near = model.neighbours(ids)
    alone = _discounted(near[:, _FOLLOWS], model.word_discounts) / max(1, model.n_pairs) + model.shared / (model.n_words + 1)
    followers = np.column_stack([near[:, 0], near[:, 1], near[:, 2:5].sum(1)])
    total = np.maximum(counts, 1)
    # An unknown word before says nothing, so the token stands alone.
    backoff = np.where(counts > 0, followers @ np.array(model.pair_discounts) / total, 1.0)
    v, w = at[: len(before)], at[len(before) :]
    keys, pair = np.unique(_pair_keys(ids[v], ids[w]), return_inverse=True)
    seen = _discounted(model.pairs(keys), model.pair_discounts)[pair]
    return np.log10(seen / total[v] + backoff[v] * alone[w]), counts[w]


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, n_tokens, n_known, train_tokens, base_score and score.

    `score` is the model's log10 probability of the whole text, `base_score` that of
    single words with half a count added to each; `n_known` tokens occur in training.
    A null text is an empty one, which has only its end token.  Repeated rows are
    scored alike, and other columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            sums = np.zeros((4, n))
            for rows, before, token in _joined(_token_pairs(batch.column("text")), LOOKED_UP_AT_ONCE):
                logs, counts = _log10_probabilities(model, before, token)
                base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                for own, values in zip(sums, (None, counts > 0, base, logs)):
                    own += np.bincount(rows, values, n)
            whole = sums[:2].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), whole[0], whole[1], pa.array([model.n_tokens] * n, pa.int64()), sums[2], sums[3]],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score, columns)


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of four fifths of them; `held_out` marks the other fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(crc_fold(F.col("doc_id")) == 1, F.lit(True))
    scores = with_scores(docs, train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
