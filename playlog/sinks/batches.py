"""Idempotent writes from streaming micro-batches (``foreachBatch``).

A micro-batch can be replayed after a failure.  Each batch therefore writes
into its own ``batch_id=N`` partitions with dynamic overwrite, so a replay
replaces exactly what the first attempt wrote, and state reads look only at
earlier batches.  ``upsert_rows`` replaces rows by key, rewriting only the
storage partitions the changed keys live in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.session import cut_lineage
from playlog.sinks.lake import REPLACE, read_partitions, write_partitioned

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_cols=(), skip_empty: bool = True,
                rebalance: bool = True) -> None:
    """Store one micro-batch's rows under ``<partitions>/batch_id=<n>``, replacing a replayed attempt."""
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    write_partitioned(out, root, list(partition_cols) + [BATCH_COL], mode=REPLACE, skip_empty=skip_empty,
                      rebalance=rebalance)


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in a micro-batch (a handful per batch)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of `left` whose key (NULL equal to NULL) does not occur in `right`."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, "left_anti")


def upsert_rows(spark: SparkSession, changed: DataFrame, root: str, schema: T.StructType, keys,
                partition_col: str) -> None:
    """Insert or replace `changed` rows by `keys`; only their storage partitions are rewritten.

    The merged partitions are checkpointed before the rewrite, so the write
    never reads the files it replaces.  Applying the same rows again changes
    nothing.
    """
    parts = partition_values(changed, partition_col)
    if not parts:
        return
    stored = read_partitions(spark, root, schema, partition_col, parts)
    merged = null_safe_anti_join(stored, changed, keys).unionByName(changed.select(*schema.fieldNames()))
    write_partitioned(cut_lineage(merged), root, [partition_col], mode=REPLACE, skip_empty=False)
