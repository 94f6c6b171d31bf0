"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

Patterns with a check (address parts, digit counts, the Luhn sum) give spans that
always count.  Looser patterns give further candidates: spelled-out mail addresses and
phone numbers without a country code.  Three labelers vote on every candidate: its
strict pattern, a gazetteer of known prefixes and domains, and the words before it.
Expectation-maximisation estimates from the votes' agreement alone how reliable each
labeler is.  The resulting probabilities train a logistic classifier on votes and shape,
which decides about the loose candidates.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.llm.ftrl import probabilities, train
from playlog.llm.spans import count_of, spans_text
from playlog.llm.tables import read_table, sha256_of, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried at its first digit only: from a later one it fails alike.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_SPELLED_EMAIL = re.compile(
    r"(?<![\w.])[\w.+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{1,63}){1,4}"
)
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")

# Gazetteer: ends of domains, first digits of cards by issuer, and phone country codes in wide use.
_DOMAIN_ENDS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "eu")
_CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_COUNTRY_CODES = ("1", "33", "34", "39", "44", "49", "55", "61", "81", "86", "91")
# First parts of addresses that belong to no host: this network, loopback, and multicast up to broadcast.
_NO_HOST = (0, 127, *range(224, 256))

_BEFORE = 40
_CUES = {
    "email": r"mail|contact|write|schreib|escrib|écri",
    "ip": r"\bip\b|host|server|address|adress|client",
    "card": r"card|visa|master|karte|tarjeta|carte|pay",
    "phone": r"phone|tel|call|mobile|fax|anruf|llam|appel|cell",
}
_AGAINST = r"version|build|isbn|invoice|order|serial|part no|€|\$"
_FOR = {kind: re.compile(cues, re.I) for kind, cues in _CUES.items()}
_NOT = re.compile(_AGAINST, re.I)

_SPAN = (
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("strict", T.BooleanType())
    .add("votes", T.StringType())
)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that follow a kind's pattern and pass its check; a match that fails is passed over whole."""
    if "@" in text:
        end = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if "at)" in text or "at]" in text:
        yield from (("email", *m.span()) for m in _SPELLED_EMAIL.finditer(text))
    if _DIGIT.search(text):
        yield from (("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))


def _apart(spans: Iterator[tuple[str, int, int]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that overlap none of those taken."""
    taken = sorted(taken, key=lambda s: s[1])
    starts = [a for _, a, _ in taken]
    reach = [0, *itertools.accumulate((b for *_, b in taken), max)]
    return [s for s in spans if reach[bisect.bisect_left(starts, s[2])] <= s[1]]


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """The votes of pattern, gazetteer and context: + for personal data, - against, 0 for no opinion."""
    found, before = text[start:end], text[max(0, start - _BEFORE) : start]
    digits = _digits(found)
    known = {
        "email": lambda: re.split("[^a-z0-9]", found.lower())[-1] in _DOMAIN_ENDS,
        "ip": lambda: int(found.split(".")[0]) not in _NO_HOST,
        "card": lambda: digits.startswith(_CARD_STARTS),
        "phone": lambda: digits.startswith(_COUNTRY_CODES) if strict else digits[0] not in "01" and digits[3] not in "01",
    }[kind]()
    context = "-" if _NOT.search(before) else "+" if _FOR[kind].search(before) else "0"
    return ("+" if strict else "0") + ("+" if known else "-") + context


@F.arrow_udf(T.ArrayType(_SPAN))
def _candidates(texts: pa.Array) -> pa.Array:
    rows = []
    for value in texts:
        text = value.as_py() or ""
        strict = list(strict_spans(text))
        loose = _apart(_loose_spans(text), strict)
        rows.append(
            [
                {"kind": k, "start": a, "end": b, "strict": sure, "votes": _votes(text, k, a, b, sure)}
                for found, sure in ((strict, True), (loose, False))
                for k, a, b in found
            ]
        )
    fields = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.string())]
    )
    return pa.array(rows, pa.list_(fields))


def label_probabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each pattern of votes marks personal data, from the counts of the patterns alone.

    Expectation-maximisation over a hidden true label, given which the labelers vote
    independently.  It starts from the majority of votes.
    """
    cast = np.array([["-0+".index(v) for v in pattern] for pattern in votes])
    chance = 1 / (1 + np.exp(-(cast - 1.0).sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        share = (counts @ chance + 1) / (counts.sum() + 2)
        for labeler in cast.T:
            by_vote = lambda weight: np.bincount(labeler, weight * counts, 3) + 0.5
            yes, no = by_vote(chance), by_vote(1 - chance)
            log_odds += np.log(yes / yes.sum())[labeler] - np.log(no / no.sum())[labeler]
        chance = 1 / (1 + np.exp(-np.clip(log_odds + np.log(share / (1 - share)), -30, 30)))
    return chance


def _accepted(candidates: DataFrame) -> list[str]:
    """The (kind, votes) combinations that the trained classifier takes for personal data; there are 108 at most."""
    found = candidates.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n")).collect()
    if not found:
        return []
    found.sort()
    counts = np.array([r["n"] for r in found], float)
    chance = label_probabilities([r["votes"] for r in found], counts)
    # One feature for each vote of each labeler and one for each kind; a pattern weighs
    # as the logarithm of its count, up to 20 examples.
    features = [
        np.array([3 * i + "-0+".index(v) for i, v in enumerate(r["votes"])] + [9 + KINDS.index(r["kind"]), 13]) for r in found
    ]
    repeats = np.minimum(20, np.ceil(np.log2(counts + 1))).astype(int)
    examples = [(f, np.ones(len(f))) for f, n in zip(features, repeats) for _ in range(n)]
    weights = train(examples, np.repeat(chance, repeats)[:, None], 14, passes=30)
    score = probabilities(np.array([weights[f].sum(axis=0) for f in features]))[:, 0]
    return [f"{r['kind']}{r['votes']}" for r, p in zip(found, score) if p >= 0.5]


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `spans` (kind, start, end, strict) for every row of `docs`.

    `strict` spans follow their kind's pattern and check; the others were added by the
    classifier and never overlap them.  A null or empty text has no spans.  Repeated
    rows give repeated results.  Other columns are not read.
    """
    candidates = stored(
        docs.select(F.col(doc_id).alias("doc_id"), _candidates(F.col(text)).alias("spans")), "private-data-candidates"
    )
    accepted = _accepted(candidates)
    kept = lambda s: s["strict"] | F.concat(s["kind"], s["votes"]).isin(accepted)
    return candidates.select("doc_id", F.filter("spans", kept).alias("spans"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_private_data(read_table(spark, folder, "documents"))
    strict: Column = F.filter("spans", lambda s: s["strict"])
    return found.withColumn("strict", strict).select(
        "doc_id",
        *(count_of(F.col("strict"), kind).alias(f"n_{kind}") for kind in KINDS),
        sha256_of(spans_text(F.col("strict"), KINDS)).alias("base_sha256"),
        spans_text(F.col("spans"), KINDS).alias("spans"),
    )
