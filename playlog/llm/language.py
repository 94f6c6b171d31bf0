"""Language identification: multinomial logistic regression on TF-IDF weighted character n-grams.

Pairs and triples of characters are hashed to features.  Their inverse document
frequencies are counted over all training documents.  The model is trained by
follow-the-regularised-leader updates with an elastic-net penalty, and a temperature
fitted on documents it has not seen makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.llm.ftrl import probabilities, train
from playlog.llm.tables import crc_fold, read_table
from playlog.llm.text_arrays import text_pieces

# The model is fitted on about this many documents of each language; frequencies are counted over all.
TRAINING_DOCUMENTS = 1_500
UNDETERMINED = "und"

_BITS = 16
_NONE = 1 << _BITS
# Lower case of the characters below 1024 whose lower case is one character.
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(1024))], np.uint32)


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (2, characters) of the pair and the triple at each character, and the rows' bounds.

    Where an n-gram would cross the end of its row stands `_NONE`.  Long texts
    come in pieces that end at white space, each with rows of its own.
    """
    begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    edges = begins[bounds]
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    small = chars < 1024
    chars = np.where(small, _LOWER[np.where(small, chars, 0)], chars)
    found = np.full((2, len(chars)), _NONE, np.int64)
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA6B)
    found[0, :-1] = (pairs ^ (pairs >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + chars[2:] * np.uint32(0x27D4EB2F)
    found[1, :-2] = (triples ^ (triples >> np.uint32(15))) * np.uint32(0x297A2D39) >> np.uint32(32 - _BITS)
    last = edges[1:][np.diff(edges) > 0] - 1
    found[:, last] = _NONE
    found[1, np.maximum(last - 1, 0)] = _NONE
    return found, edges


def _rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """The feature numbers of each text."""
    before = []
    for _, bounds, data, _, goes_on in text_pieces(texts):
        found, edges = _ngrams(data, bounds)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            own = found[:, a:b].ravel()
            before.append(own[own != _NONE])
            if not goes_on:
                yield np.concatenate(before)
                before = []


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a partition by feature; the count under `_NONE` is that of all documents."""
    counts, seen = np.zeros(_NONE + 1, np.int64), np.zeros(_NONE, bool)
    for batch in batches:
        for own in _rows(batch.column(0)):
            seen[own] = True
            counts[:_NONE] += seen
            counts[_NONE] += 1
            seen[own] = False
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(at, pa.int64()), "n": pa.array(counts[at], pa.int64())})


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of scores under which the true languages are likeliest."""
    if not len(scores):
        return 1.0
    loss = lambda t: -np.log(probabilities(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


class LanguageModel:
    """Weights by feature with the inverse document frequencies multiplied in, for each of `languages`."""

    def __init__(self, languages: list[str], weights: np.ndarray) -> None:
        self.languages, self.weights = languages, weights


def fit_language(docs: DataFrame) -> LanguageModel:
    """Trains on `docs` (doc_id, text, lang) outside the held-out fold; rows without lang or text are left out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (crc_fold(F.col("doc_id")) != 0))
    counted = known.select("text").mapInArrow(_count_documents, "feature bigint, n bigint")
    frequencies = np.zeros(_NONE + 1)
    for row in counted.groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator():  # 65,537 rows at most
        frequencies[row["feature"]] = row["n"]
    idf = np.log((1 + frequencies[_NONE]) / (1 + frequencies[:_NONE])) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, langs = [], []
        for batch in batches:
            for own in _rows(batch.column("text")):
                at, n = np.unique(own, return_counts=True)
                examples.append((np.r_[at, _NONE], np.r_[10 * n / max(1, n.sum()) * idf[at], 1.0]))
            langs += batch.column("lang").to_pylist()
        names = sorted(set(langs))
        truth = np.array([names.index(x) for x in langs], int)
        aside = np.arange(len(langs)) % 5 == 0
        targets = np.eye(max(2, len(names)))[truth]
        kept = np.flatnonzero(~aside)
        weights = train([examples[k] for k in kept], targets[kept], _NONE + 1, l1=0.02, l2=0.05, passes=3)
        scores = np.array([examples[k][1] @ weights[examples[k][0]] for k in np.flatnonzero(aside)])
        weights = weights / _temperature(scores, truth[aside])
        weights[:_NONE] *= idf[:, None]
        yield pa.RecordBatch.from_pydict({"names": [names], "weights": [weights.astype(np.float32).tobytes()]})

    shares = known.groupBy("lang").agg(F.lit(float(TRAINING_DOCUMENTS)).alias("wanted"), F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(shares), "lang").where(place * F.col("n") < F.col("wanted"))
    sample = sample.select("doc_id", "text", "lang").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "lang", "text")
    fitted = sample.select("text", "lang").mapInArrow(fit, "names array<string>, weights binary").first()
    if fitted is None or not fitted["names"]:
        return LanguageModel([], np.zeros((_NONE + 1, 2), np.float32))
    return LanguageModel(fitted["names"], np.frombuffer(fitted["weights"], np.float32).reshape(_NONE + 1, -1))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of `lang` and its probability `score`; `und` with score 0 for texts without letters and null texts."""
    names, weights = model.languages, model.weights.copy()
    bias = weights[_NONE].copy()
    weights[_NONE] = 0

    @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def predict(texts: pa.Array) -> pa.Array:
        sums, used = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
        letters = np.zeros(len(texts), bool)
        for first, bounds, data, _, _ in text_pieces(texts):
            found, edges = _ngrams(data, bounds)
            n = len(bounds) - 1
            here = slice(first, first + n)
            rows = np.repeat(np.arange(n), np.diff(edges))
            used[here] += np.bincount(rows, (found != _NONE).sum(axis=0), n)
            for k in range(weights.shape[1]):
                own = weights[:, k]
                sums[here, k] += np.bincount(rows, own[found[0]] + own[found[1]], n)
            plain = ((data | 32) >= 97) & ((data | 32) <= 122)
            letters[here] |= np.diff(np.r_[0, np.cumsum(plain)][bounds]) > 0
        chances = probabilities(bias + 10 * sums / np.maximum(1, used)[:, None]) if len(texts) else sums
        langs, best = [], []
        for k in range(len(texts)):
            if names and (letters[k] or any(map(str.isalpha, texts[k].as_py() or ""))):
                top = int(chances[k, : len(names)].argmax())
                langs.append(names[top])
                best.append(float(chances[k, top]))
            else:
                langs.append(UNDETERMINED)
                best.append(0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(best, pa.float64())], names=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; `held_out` marks those the model never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return docs.select(
        "doc_id",
        (crc_fold(F.col("doc_id")) == 0).alias("held_out"),
        predicted_language(F.col("text"), fit_language(docs)).alias("p"),
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
