"""The command-line runner writes a query's result as Parquet."""

import tempfile

import pytest

from playlog.__main__ import main, resolve


def test_run_writes_the_query_result(spark, sf01):
    out = tempfile.mkdtemp(prefix="playlog-cli-") + "/top"
    main(["run", "playlog.plans.audience:top_artists", sf01, out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 20 and sorted(r["rank"] for r in rows) == list(range(1, 21))


def test_query_must_be_module_and_function():
    with pytest.raises(SystemExit):
        resolve("playlog.plans.audience")
