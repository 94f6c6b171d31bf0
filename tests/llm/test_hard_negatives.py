"""Mined negatives against scoring every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import hard_negatives as mining


def plain_negatives(rows, is_anchor, least=80):
    """Rows are (id, label, vector) without repeated ids."""
    fit = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for anchor, (label, vector) in fit.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in fit.items() if i != anchor)
        for score, positive in [r for r in ranked if fit[r[1]][0] == label][:5]:
            others = [
                (s, i) for s, i in ranked if fit[i][0] != label and -least * score <= -100 * s <= -100 * score
            ]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(others[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_scoring_all_pairs(spark, monkeypatch, spread):
    r = np.random.RandomState(3)
    centres = r.normal(size=(4, 8))
    rows = [(i, int(r.randint(3)), (centres[r.randint(4)] + spread * r.normal(size=8)).tolist()) for i in range(400)]
    rows += [(i, i % 3, rows[0][2]) for i in range(400, 460)]  # ties
    rows += [(460, None, [1.0] * 8), (470, 1, None), (480, 1, [math.nan] * 8), (490, 1, [math.inf] * 8), (500, 1, [None, 1.0])]
    rows += [(None, 1, [1.0] * 8), (510, 1, []), (520, 2, [3.0, 1.0]), (530, 7, [1.0] * 8), (540, 2, (-centres[0]).tolist())]
    df = spark.createDataFrame(rows, "id int, label int, vector array<double>")
    monkeypatch.setattr(mining, "TREE_ANCHORS", 20)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    repeated = df.unionByName(df).withColumn("tree", F.lit("x"))
    assert sorted(map(tuple, mining.hard_negatives(repeated, F.col("id") % 10 == 0).collect())) == want
    assert len(want) > 100


def test_ranges_leave_out_rows_and_never_the_wrong_ones():
    r = np.random.RandomState(5)
    vectors = np.floor(256 * (np.repeat(r.normal(size=(6, 16)), 200, 0) + 0.01 * r.normal(size=(1200, 16))))
    block = mining._Block(np.arange(1200), np.zeros(1200), vectors)
    anchors = vectors[::20]
    scored = 0
    for place, (k, parent, last, edge) in enumerate(mining.spanning_tree(anchors)):
        true = vectors @ anchors[k]
        limit = np.sort(true)[-50]
        rows, scores = block.scores(place, parent, last, edge, anchors[k], lambda low, high: high >= limit)
        assert (scores == true[rows]).all() and set(np.flatnonzero(true >= limit)) <= set(rows)
        assert len(block.held) <= 8
        scored += len(rows)
    assert scored < 0.5 * 60 * 1200


def test_empty_and_huge(spark):
    df = spark.createDataFrame([], "id int, label int, vector array<double>")
    assert mining.hard_negatives(df, F.col("id") % 10 == 0).count() == 0
    df = spark.createDataFrame([(k, k % 2, [1e300, 1.0]) for k in range(6)], "id int, label int, vector array<double>")
    assert mining.hard_negatives(df, F.col("id") == 0).count() == 6
