"""Vectorised tokenizing and hashing of Arrow string columns.

Texts are read straight from Arrow's buffers as UTF-8 bytes, in chunks of a few
hundred kilobytes, so that memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

# Powers that a worker keeps: enough for any chunk but one with a very long word.
_KEPT_POWERS = CHUNK_BYTES + (1 << 16)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(groups: dict[int, bytes], other: int) -> np.ndarray:
    """A class for each of the 256 bytes: the key of the group that holds it, else `other`."""
    classes = np.full(256, other, np.uint8)
    for value, members in groups.items():
        classes[list(members)] = value
    return classes


SPACES = b" \t\n\x0b\x0c\r"
# Words are runs of anything but white space.
WORDS = byte_classes({0: SPACES}, 1)

# Hash value of each byte, the same for an ASCII letter in either case.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row bounds, bytes) for runs of whole texts; a null text is an empty one."""
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, bounds[first : last + 1] - bounds[first], data[bounds[first] : bounds[last]]
        first = last


def text_pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool, bool]]:
    """`text_chunks` with long texts cut at white space into pieces of about `size` bytes.

    The two flags say whether the first row began in an earlier piece, and whether the
    last row goes on in the next one.  Only a single longer word makes a larger piece.
    """
    for first, bounds, data in text_chunks(texts):
        at = 0
        while len(bounds) == 2 and len(data) - at > size:
            end = at + size
            while end < len(data) and data[end] not in SPACES:
                end += 1
            if end == len(data):
                break
            yield first, np.array([0, end - at]), data[at:end], at > 0, True
            at = end
        yield first, bounds - np.minimum(bounds, at), data[at:], at > 0, False


def tokens(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the runs of equal non-zero class; no run crosses a row's bound."""
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    kept = np.flatnonzero(kind[cuts[:-1]])
    starts, ends = cuts[kept], cuts[kept + 1]
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, _KEPT_POWERS), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= _KEPT_POWERS:
            _powers[name] = table
    return table[:size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given spans of bytes; ASCII letters hash alike in either case.

    One polynomial prefix sum over all bytes gives every span's hash by a subtraction.
    """
    size = len(data) + 1
    prefix = np.zeros(size, np.uint64)
    np.cumsum(_VALUES[data] * _power_table("base", _BASE, size)[:-1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table("inverse", _BASE_INVERSE, size)[starts])


def hashed_tokens(texts: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, token hashes, their texts counted from 0) for runs of whole texts.

    Tokens are runs of one class of bytes, white space being class 0.  Long texts are
    hashed in pieces, so memory follows the number of their tokens and not of their bytes.
    """
    waiting = []
    for _, bounds, data, _, goes_on in text_pieces(texts):
        starts, ends, rows = tokens(data, bounds, classes)
        waiting.append(span_hashes(data, starts, ends))
        if not goes_on:
            if len(waiting) > 1:
                hashes = np.concatenate(waiting)
                yield 1, hashes, np.zeros(len(hashes), np.int64)
            else:
                yield len(bounds) - 1, waiting[0], rows
            waiting = []


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column with `counts` of the given values in each row."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), values)
