"""The word-pair model against plain Python that follows the formulas word by word."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm import kneser_ney, text_arrays


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^ \t-\r]+", lowered), "<end>"]


def discount(count, seen):
    """Seen holds how many things were seen 1, 2, 3 and 4 times."""
    if not count:
        return 0
    k = min(count, 3)
    if not seen[k] or not seen[k + 1]:
        return 0.5 * k
    return min(max(k - (k + 1) * seen[1] / (seen[1] + 2 * seen[2]) * seen[k + 1] / seen[k], 0), k)


def plain_scores(training, texts):
    lines = [["<start>", *words_of(t)] for t in training]
    words = Counter(w for line in lines for w in line[1:])
    contexts = Counter(w for line in lines for w in line[:-1])
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    follows = Counter(w for _, w in pairs)
    pairs_seen, follows_seen = Counter(pairs.values()), Counter(follows.values())
    n = sum(words.values())
    shared = sum(discount(c, follows_seen) for c in follows.values()) / len(pairs)
    out = []
    for text in texts:
        line = ["<start>", *words_of(text)]
        base = score = 0
        for v, w in zip(line, line[1:]):
            base += math.log10((words[w] + 0.5) / (n + 0.5 * (len(words) + 1)))
            alone = (follows[w] - discount(follows[w], follows_seen)) / len(pairs) + shared / (len(words) + 1)
            if contexts[v]:
                after = [discount(c, pairs_seen) for (a, _), c in pairs.items() if a == v]
                c = pairs[v, w]
                alone = (c - discount(c, pairs_seen) + sum(after) * alone) / contexts[v]
            score += math.log10(alone)
        out.append((len(line) - 1, sum(words[w] > 0 for w in line[1:]), n, base, score))
    return out


def test_scores_equal_plain_counting(spark):
    r = random.Random(4)
    vocabulary = ["the", "The", "é", "a b", "x.", *(f"w{k}" for k in range(30))]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice([" ", "\n", "  ", "\t"]) for _ in range(n))
    training = [None, "", " ", "the", "the", text(3000), *(text(r.randint(1, 40)) for _ in range(60))]
    scored = [*training, "never seen words", text(50)]
    model = kneser_ney.train(spark.createDataFrame([(t, 1) for t in training], "text string, part int"))
    docs = spark.createDataFrame(list(enumerate(scored)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:] for r in kneser_ney.with_scores(docs, model).collect()}
    for k, want in enumerate(plain_scores(training, scored)):
        assert got[k] == pytest.approx(want, rel=1e-6), scored[k]


def test_long_texts_give_the_same_pairs_in_pieces(monkeypatch):
    texts = pa.array(["a b " * 100, "", None, "x" * 90 + " y z", "é  ü\n" * 40, "end"])
    whole = [np.concatenate(c) for c in zip(*kneser_ney._token_pairs(texts))]
    monkeypatch.setattr(text_arrays.text_pieces, "__defaults__", (16,))
    monkeypatch.setattr(text_arrays, "CHUNK_BYTES", 16)
    pieces = [np.concatenate(c) for c in zip(*kneser_ney._token_pairs(texts))]
    assert len(whole[0]) == 201 + 1 + 1 + 4 + 81 + 2
    for a, b in zip(whole, pieces):
        assert (a == b).all()


def test_pieces_join_up_to_the_text():
    texts = ["ab " * 50, "", None, "x" * 90 + " y", "é " * 40]
    whole = {}
    for first, bounds, data, begun, goes_on in text_arrays.text_pieces(pa.array(texts), 32):
        for k in range(len(bounds) - 1):
            assert (first + k in whole) == (begun and k == 0)
            whole[first + k] = whole.get(first + k, b"") + data[bounds[k] : bounds[k + 1]].tobytes()
    assert [whole[k].decode() for k in range(len(texts))] == [t or "" for t in texts]


def test_nothing_to_learn_from(spark):
    model = kneser_ney.train(spark.createDataFrame([], "text string"))
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id int, text string")
    rows = sorted(map(tuple, kneser_ney.with_scores(docs, model).collect()))
    assert rows == [(1, 3, 0, 0, 0.0, 0.0)] * 2 + [(2, 1, 0, 0, 0.0, 0.0)]
    assert kneser_ney.with_scores(docs.limit(0), model).count() == 0


def test_pairs_predict_held_out_texts(spark, sf01):
    rows = kneser_ney.scored_texts(spark, sf01).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_a_part_is_visited_once_for_many_chunks_of_text(spark, monkeypatch):
    monkeypatch.setattr(text_arrays, "CHUNK_BYTES", 16)
    model = kneser_ney.train(spark.createDataFrame([("a b c d e f g h",)], "text string"))
    visits = []
    mapped = kneser_ney._mapped
    monkeypatch.setattr(kneser_ney, "_mapped", lambda *part: visits.append(part) or mapped(*part))
    pieces = list(kneser_ney._joined(kneser_ney._token_pairs(pa.array(["a b c d e f g h"] * 50)), 1 << 20))
    for _, before, token in pieces:
        kneser_ney._log10_probabilities(model, before, token)
    assert sum(len(rows) for rows, _, _ in pieces) == 50 * 9
    assert visits and len(visits) == len(set(visits))
