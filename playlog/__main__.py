"""Run one query from the command line and store its result as Parquet.

    python -m playlog run playlog.plans.rollups:plays_by_state_level /data/warehouse /data/out/plays
    spark-submit --py-files playlog.zip playlog/__main__.py run \
        playlog.plans.sessions:user_sessions s3a://lake/warehouse s3a://lake/out/sessions

The query is named as ``module:function``; the function takes
``(spark, warehouse_folder)`` and returns a DataFrame.  The session comes
from the usual Spark configuration (``spark-defaults.conf`` or
``--conf``), which must name a shared ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(target: str):
    module, _, name = target.partition(":")
    if not name:
        raise SystemExit(f"name the query as module:function, got {target!r}")
    return getattr(importlib.import_module(module), name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="playlog")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a query and write its result as Parquet")
    run.add_argument("query", help="module:function, for example playlog.plans.sessions:user_sessions")
    run.add_argument("warehouse", help="folder holding one Parquet dataset per table")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    fn = resolve(args.query)
    spark = SparkSession.builder.appName(f"playlog {args.query}").getOrCreate()
    fn(spark, args.warehouse).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
