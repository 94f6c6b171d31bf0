"""Quality scores of documents: logistic regression on hashed word n-grams.

Tokens are runs of letters and digits, in lower case, and runs of other signs.  A
word that repeats the one before becomes a repeat mark.  Single tokens and pairs are
hashed to features whose values are their shares of the text, so a score is a sparse
dot product that does not depend on the text's length.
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
from playlog.llm.text_arrays import SPACES, byte_classes, hashed_tokens, mix

# The model is fitted on at most this many labelled documents, those with the smallest id hashes.
TRAINING_DOCUMENTS = 10_000
ACCEPTED_SCORE = 0.3

_BITS = 18
_BIAS = 1 << _BITS
_SCALE = 20.0
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_CLASSES = byte_classes({0: SPACES, 2: _SIGNS}, 1)
_REPEAT = np.uint64(0x7265706561740001)


def _features(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their rows, one for each token and each pair of neighbours."""
    same = rows[1:] == rows[:-1]
    marked = words.copy()
    marked[1:][same & (words[1:] == words[:-1])] = _REPEAT
    pairs = mix(marked[:-1] * np.uint64(3) + marked[1:])[same]
    shift = np.uint64(64 - _BITS)
    return (np.r_[marked, pairs] >> shift).astype(np.int32), np.r_[rows, rows[1:][same]]


def _examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for n, words, own in hashed_tokens(texts, _CLASSES):
        features, rows = _features(words, own)
        for row in range(n):
            at, counts = np.unique(features[rows == row], return_counts=True)
            yield np.r_[at, np.int32(_BIAS)], np.r_[_SCALE * counts / max(1, counts.sum()), 1.0]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, targets = [], []
    for batch in batches:
        examples += _examples(batch.column("text"))
        targets += batch.column("quality").to_pylist()
    weights = np.zeros(_BIAS + 1)
    if examples:
        weights = train(examples, np.array(targets, float)[:, None], _BIAS + 1)[:, 0]
    yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()]})


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of a model trained on labelled documents outside the held-out fold.

    Rows of `labels` (doc_id, quality) without a quality are left out.  Without any
    labelled document every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & (crc_fold(F.col("doc_id")) != 0))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(TRAINING_DOCUMENTS)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id", "quality", "text")
    fitted = sample.select("text", "quality").mapInArrow(_fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros(_BIAS + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of a whole text, higher for better texts; a null text is scored as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for n, words, own in hashed_tokens(texts, _CLASSES):
            features, rows = _features(words, own)
            total = np.bincount(rows, weights[features], n)
            sums.append(weights[_BIAS] + _SCALE * total / np.maximum(1, np.bincount(rows, minlength=n)))
        return pa.array(probabilities(np.concatenate(sums)[:, None])[:, 0])

    return score(text)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; `held_out` marks those the model never learned from."""
    docs = read_table(spark, folder, "documents")
    weights = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", (crc_fold(F.col("doc_id")) == 0).alias("held_out"), quality_score(F.col("text"), weights).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose score reaches `ACCEPTED_SCORE`, with all their columns."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= ACCEPTED_SCORE)
