"""Exact medians with many equal values, missing ones and missing groups."""

import statistics

from playlog.operators.stats import exact_median


def test_median_with_ties(spark):
    groups = {"a": [0.0] * 500 + [1.0] * 499, "b": [0.0] * 50 + [3.0] * 50, "c": [7.0], None: [1.0, 2.0, 2.0, 9.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None)]
    found = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r["k"]: r["median"] for r in found} == {k: statistics.median(v) for k, v in groups.items()}
