"""Runs against a search over every start and period.  All texts are made up."""

import random
import time

import pytest

from playlog.llm.periodic_runs import periodic_runs, runs_of, text_runs, with_runs


def plain_runs(words, min_words=2):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                # The smallest period of a stretch comes first.
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_all_runs_of_random_words(letters):
    r = random.Random(letters)
    for _ in range(1500):
        words = [r.randrange(letters) for _ in range(r.randint(0, 40))]
        if r.random() < 0.5:
            words = words[:9] * r.randint(1, 5) + words[9:]
        got = sorted((s, e - s, p) for (s, p), e in runs_of(words).items())
        assert got == plain_runs(words), words
        texts = [b"%d" % w for w in words]
        assert text_runs(texts) == plain_runs(words, 12), words


def test_nothing_is_missed_in_long_texts():
    r = random.Random(8)
    for _ in range(150):
        words = []
        while len(words) < 400:
            piece = [b"%d" % r.randrange(50) for _ in range(r.randint(1, 30))]
            words += piece * r.choice([1, 1, 2, 3]) + piece[: r.randint(0, len(piece))]
            words += words[-40:-20] if r.random() < 0.3 else []
        assert text_runs(words) == plain_runs(words, 12)


def test_one_repeated_word_takes_time_in_proportion():
    started = time.monotonic()
    assert text_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert text_runs([b"a", b"b", b"c"] * 30_000) == [(0, 90_000, 3)]
    assert time.monotonic() - started < 30


def test_odd_rows(spark):
    loop = "go on and " * 5
    rows = [(1, None), (2, ""), (3, " \t"), (4, "a\n b"), (5, "x " + loop + "y"), (5, "x " + loop + "y"), (None, "é é " * 12)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in with_runs(df).collect()}
    assert got == {
        1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a b"), 5: ([(1, 15, 3)], "x go on and y"), None: ([(0, 12, 1)], "é é"),
    }
    assert with_runs(df.limit(0)).count() == 0
    assert df.select(periodic_runs("text", 4).alias("f")).where("size(f.runs) > 0").count() == 3
