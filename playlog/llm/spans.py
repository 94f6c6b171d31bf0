"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, ordered by start and then as `kinds` lists them, joined by commas."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
