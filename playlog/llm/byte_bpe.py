"""Byte-level BPE through a sentencepiece model that is written straight from a vocabulary of ranks.

Each byte is mapped to a printable character, as sentencepiece works on text.  A
token's piece is its bytes in that mapping and its score the negative rank, so the
best-scored merge is the one of the lowest rank.  Normalisation is switched off.
Texts are split by a pattern first, and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.tables import read_table, sha256_of
from playlog.llm.text_arrays import list_array, text_chunks

# How texts are split before the merges of these vocabularies apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for ASCII texts, spelled for Python's own `re`, which is faster.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""

VOCABULARY = "byte_bpe_50k.tiktoken"

# One character for each byte: U+0100 on, where no character is white space or combines with others.
_CHARS = "".join(chr(0x100 + b) for b in range(256))

# Bytes of encoded parts that a Python worker remembers: the first ones, among which are the frequent ones.
_REMEMBERED = 24 << 20


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a file of base64 tokens and ranks, by rank."""
    with open(path, "rb") as f:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, f))
    assert [rank for rank, _ in ranked] == list(range(len(ranked))), "ranks have gaps"
    return [token for _, token in ranked]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the id after the last is for unknown pieces."""
    as_chars = lambda token: codecs.charmap_decode(token, "strict", _CHARS)[0].encode()
    pieces = [
        _message(1, _message(1, as_chars(token)) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
        for rank, token in enumerate(vocabulary)
    ]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    bpe = _message(2, _number(3, 2) + _number(4, len(vocabulary) + 1) + _number(40, len(vocabulary)))
    # Identity, without an added first space, removed spaces or replaced spaces.
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*pieces, unknown, bpe, normaliser])


class _Parts(dict):
    """Ids of each part of a text, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: tuple[bytes, ...]) -> None:
        self.whole = {token: struct.pack("<i", rank) for rank, token in enumerate(vocabulary)}
        self.left = _REMEMBERED
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(list(vocabulary)))

    def __missing__(self, part: str) -> bytes:
        raw = part.encode()
        ids = self.whole.get(raw)  # a part that is a token needs no merges
        if ids is None:
            ids = np.array(self.encoder.encode(codecs.charmap_decode(raw, "strict", _CHARS)[0]), np.int32).tobytes()
        if len(part) <= 40 and self.left > 0:
            self[part] = ids
            self.left -= 200 + len(ids)  # both objects and their place in the table
        return ids


def split(text: str) -> list[str]:
    """The parts of a text that are encoded separately; together they are the text."""
    return re.findall(ASCII_SPLIT, text) if text.isascii() else regex.findall(SPLIT, text)


@functools.lru_cache(maxsize=2)
def _parts(vocabulary: tuple[bytes, ...]) -> _Parts:
    return _Parts(vocabulary)


def encode(texts: pa.Array, parts: _Parts) -> pa.Array:
    """Token ids of whole texts as lists; a null or empty text has none."""
    found = [b"".join(map(parts.__getitem__, split(text.as_py() or ""))) for text in texts]
    flat = np.frombuffer(b"".join(found), np.int32)
    return list_array(pa.array(flat), np.array([len(x) // 4 for x in found], np.int64))


def decode(ids: pa.Array, vocabulary: tuple[bytes, ...]) -> pa.Array:
    """The bytes that lists of token ids stand for."""
    token = vocabulary.__getitem__
    return pa.array([b"".join(map(token, own.values.to_numpy().tolist())) for own in ids], pa.binary())


@functools.lru_cache(maxsize=2)
def _unpacked(packed: bytes) -> tuple[bytes, ...]:
    out, at = [], 0
    while at < len(packed):
        size = packed[at] | packed[at + 1] << 8
        out.append(packed[at + 2 : at + 2 + size])
        at += 2 + size
    return tuple(out)


def with_token_ids(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, `ids` and `decoded`, the bytes that the ids decode to.

    A null text is an empty one.  Repeated rows are encoded alike, and other columns are
    left out.  One chunk of texts is held at a time, or one longer text.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    packed = b"".join(struct.pack("<H", len(t)) + t for t in read_vocabulary(os.path.join(folder, VOCABULARY)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _unpacked(packed)
        parts = _parts(vocabulary)
        for batch in batches:
            for first, bounds, _ in text_chunks(batch.column("text")):
                rows = batch.slice(first, len(bounds) - 1)
                ids = encode(rows.column("text"), parts)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids, decode(ids, vocabulary)], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    return with_token_ids(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha256_of(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
