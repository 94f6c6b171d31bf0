"""Document fingerprints that follow edit distance: order MinHash over words.

A text's k-mers are its runs of `K` words, each numbered by how often it has
occurred before, so repetition counts.  Their hashes fall into `BINS` bins; in each
bin the `PICKED` smallest are selected, put back into text order and hashed as a
tuple.  Two texts agree in a bin only if they share the selected k-mers and their
order, so moving text around lowers the likeness as well as replacing it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 5
BINS = 64
PICKED = 2

# An element packs 39 bits of hash above 24 bits of position; the top 6 bits of the hash are its bin.
_PLACE_BITS = 24
_BIN_SHIFT = 63 - (BINS - 1).bit_length()
_PLACE = (1 << _PLACE_BITS) - 1


def _packed(value: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(value, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(place.bitwiseAND(_PLACE))


def _hash_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, _PLACE_BITS)


def _bin_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, _BIN_SHIFT)


def _occurrence(sorted_kmers: Column, kmer: Column, at: Column) -> Column:
    """How many equal k-mers stand before index `at`: a binary search for where their run begins."""

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        below = _hash_of(F.get(sorted_kmers, middle)) < _hash_of(kmer)
        open_ = span["low"] < span["high"]
        return F.struct(
            F.when(open_ & below, middle + 1).otherwise(span["low"]).alias("low"),
            F.when(open_ & ~below, middle).otherwise(span["high"]).alias("high"),
        )

    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(31)), F.struct(F.lit(0).alias("low"), at.alias("high")), halve, lambda span: at - span["low"]
    )
    repeats = (at > 0) & (_hash_of(F.get(sorted_kmers, at - 1)) == _hash_of(kmer))
    return F.when(repeats, search).otherwise(0)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """`df` with column `name`: an ascending array of (bin, tuple hash) values, packed into one long each.

    Words are separated by white space.  A text of fewer than `K` words is one k-mer,
    and a null or blank text has an empty fingerprint.
    """
    others = [F.col(f"`{c}`") for c in df.columns]
    step = df.select(*others, F.transform(F.split(F.trim(F.col(text)), r"\s+"), lambda w: F.xxhash64(w)).alias("__words"))
    blank = F.coalesce(F.trim(F.col(text)), F.lit("")).rlike(r"^\s*$")
    count = F.greatest(F.size("__words") - K + 1, F.lit(1))
    kmers = F.transform(
        F.sequence(F.lit(1), count), lambda at: _packed(F.xxhash64(F.slice("__words", at, K)), at.cast("bigint"))
    )
    step = step.select(*others, F.when(~blank, F.sort_array(kmers)).alias("__kmers"))
    numbered = F.transform(
        "__kmers",
        lambda v, at: _packed(F.xxhash64(_hash_of(v), _occurrence(F.col("__kmers"), v, at)), v),
    )
    step = step.select(*others, F.sort_array(numbered).alias("__order"))
    first_in_bin = F.filter(
        "__order",
        lambda v, at: (at < PICKED) | (_bin_of(F.get("__order", at - PICKED)) != _bin_of(v)),
    )
    step = step.select(*others, first_in_bin.alias("__picked"))

    def tuple_hash(v: Column, at: Column) -> Column:
        """For the first element of a bin its tuple's hash, else null."""
        own = F.filter(F.slice("__picked", at + 1, PICKED), lambda other: _bin_of(other) == _bin_of(v))
        in_text_order = F.sort_array(F.transform(own, lambda o: F.struct(o.bitwiseAND(_PLACE), _hash_of(o).alias("hash"))))
        opens = (at == 0) | (_bin_of(F.get("__picked", at - 1)) != _bin_of(v))
        value = F.shiftrightunsigned(F.xxhash64(F.transform(in_text_order, lambda o: o["hash"])), 40)
        return F.when(opens, F.shiftleft(_bin_of(v), 24).bitwiseOR(value))

    signature = F.array_compact(F.transform("__picked", tuple_hash))
    return step.select(*others, F.coalesce(signature, F.array().cast("array<bigint>")).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Share of the bins filled in either fingerprint in which both agree, from 0 to 1; 1 for two empty ones."""
    bins = F.size(F.array_union(F.transform(one, lambda v: F.shiftright(v, 24)), F.transform(other, lambda v: F.shiftright(v, 24))))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / bins)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal values joined by dots."""
    return F.array_join(F.transform(fingerprint, F.hex), ".")
