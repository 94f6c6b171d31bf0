"""Credentials in texts, found by all rules in one pass over the bytes.

The rules' expressions are compiled into one automaton.  Reading a text once gives the
places where some rule matches.  From the first of them a second, reversed automaton
of that rule finds where the match begins.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.llm.automaton import Automaton
from playlog.llm.spans import count_of, spans_text
from playlog.llm.tables import read_table, sha256_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    A match of `pattern` counts if at least `least` characters of it are left behind what
    `lead` matches at its beginning; a shorter match is passed over whole.
    """

    kind: str
    pattern: str
    least: int = 0
    lead: str = ""
    any_case: bool = False


# Three general rules, then the token formats of widely used services.
RULES = (
    Rule(
        "assign",
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        least=12,
        lead=r"""[^:=]*[:=]\x20*["']?""",
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
)


@functools.cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton]]]:
    """The automaton of all rules, and for each rule its own one and the reversed one."""
    expressions = [(rule.pattern, rule.any_case) for rule in rules]
    own = [(Automaton([e], anywhere=True), Automaton([e], anywhere=False, backwards=True)) for e in expressions]
    return Automaton(expressions, anywhere=True), own


def scan(data: bytes, rules: tuple[Rule, ...] = RULES) -> Iterator[tuple[int, int, int]]:
    """Rule number, start and end in bytes of all secrets: per rule leftmost, longest and without overlap."""
    forward, single = _compiled(rules)
    rows, quiet, state = forward.rows, forward.quiet, forward.start
    hits = []
    for at, byte in enumerate(data):
        state = rows[state][byte]
        if state >= quiet:
            hits.append((at, state))
    if not hits:
        return
    # A match grows while its rule goes on ending at every byte: [first end, last end] of each.
    runs: list[list[list[int]]] = [[] for _ in rules]
    for at, state in hits:
        for number in forward.ends[state]:
            own = runs[number]
            if own and own[-1][1] == at - 1:
                own[-1][1] = at
            else:
                own.append([at, at])
    for number, rule in enumerate(rules):
        done = 0
        for first, last in runs[number]:
            again, reverse = single[number]
            start = _begin(data, reverse, first, done)
            if start is None:  # it began inside the match before; another one may begin behind that
                first = _first_end(data, again, done, last)
                start = None if first is None else _begin(data, reverse, first, done)
            if start is None:
                continue
            done = last + 1
            found = data[start:done].decode("ascii")
            if len(found) - (len(re.match(rule.lead, found)[0]) if rule.lead else 0) >= rule.least:
                yield number, start, done


def _first_end(data: bytes, forward: Automaton, start: int, last: int) -> int | None:
    """Where the first match within data[start : last + 1] has its first possible last byte."""
    state = forward.start
    for at in range(start, last + 1):
        state = forward.rows[state][data[at]]
        if state >= forward.quiet:
            return at
    return None


def _begin(data: bytes, reverse: Automaton, last: int, stop: int) -> int | None:
    """The leftmost start from `stop` on of a match whose last byte is `last`."""
    state, start = reverse.start, None
    dead = _dead_state(reverse)
    for at in range(last, stop - 1, -1):
        state = reverse.rows[state][data[at]]
        if state == dead:
            break
        if state >= reverse.quiet:
            start = at
    return start


@functools.cache
def _dead_state(automaton: Automaton) -> int:
    """The state that no byte leaves and where nothing ends."""
    return next((s for s in range(automaton.quiet) if set(automaton.rows[s]) == {s}), -1)


@F.arrow_udf(_SPANS)
def _secrets(texts: pa.Array) -> pa.Array:
    found = []
    for value in texts:
        data = value.as_buffer().to_pybytes() if value.is_valid else b""
        spans = []
        at, chars = 0, 0
        for number, start, end in sorted(scan(data), key=lambda s: s[1]):
            # Characters are counted on from the span before.
            chars += len(data[at:start].decode())
            at = start
            spans.append({"kind": RULES[number].kind, "start": chars, "end": chars + end - start})
        found.append(spans)
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `spans` (kind, start, end in code points) for every row of `docs`.

    Spans of different kinds may overlap.  A null or empty text has none.  Repeated rows
    give repeated results.  Other columns are not read.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), _secrets(F.col(text)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    general = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return (
        find_secrets(read_table(spark, folder, "documents"))
        .withColumn("general", general)
        .select(
            "doc_id",
            *(count_of(F.col("general"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            sha256_of(spans_text(F.col("general"), BASE_KINDS)).alias("base_sha256"),
            spans_text(F.col("spans"), tuple(r.kind for r in RULES)).alias("spans"),
        )
    )
