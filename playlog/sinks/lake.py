"""Writers for the lake's partitioned Parquet tables.

Two write modes:

* ``append``: add the rows; running the same batch twice stores it twice.
* ``replace``: dynamic partition overwrite; only the partitions present in the
  batch are replaced, so rerunning a batch leaves the table unchanged.  A caller
  that knows which stored partitions the batch stands for names them in
  `replaces`; those that the batch has no rows for any more are hidden from readers.

An empty batch writes nothing, not even a folder: an empty partitioned write
would leave a folder without files, from which no reader can infer a schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APPEND = "append"
REPLACE = "replace"

# Folder value that Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned(df: DataFrame, root: str, partition_cols, mode: str = APPEND,
                      skip_empty: bool = True, rebalance: bool = True, replaces=(), order_by=()) -> bool:
    """Write `df` under `root` partitioned by `partition_cols`.

    Rows are rebalanced on the partition columns first so each output folder
    gets a few well-sized files instead of one file per task and partition;
    adaptive execution splits a hot partition into several writers.
    Rows of a file are sorted by `order_by`.
    Returns False when the batch was empty and nothing was written.
    """
    if mode not in (APPEND, REPLACE):
        raise ValueError(f"mode must be {APPEND!r} or {REPLACE!r}")
    spark = df.sparkSession
    before = {d: file_names(spark, f"{root}/{d}") for d in replaces}
    written = not (skip_empty and df.isEmpty())
    if written:
        _write(df, root, partition_cols, mode, rebalance, order_by)
    for part_dir, names in before.items():
        # The write gives every partition it replaces new files.
        if names & file_names(spark, f"{root}/{part_dir}"):
            hide_partition(spark, root, part_dir)
    return written


def _write(df: DataFrame, root: str, partition_cols, mode: str, rebalance: bool, order_by=()) -> None:
    out = df.hint("rebalance", *partition_cols) if rebalance and partition_cols else df
    if order_by:
        out = out.sortWithinPartitions(*partition_cols, *order_by)
    writer = out.write.mode("append" if mode == APPEND else "overwrite")
    if mode == REPLACE:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(root)


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a declared schema.

    With a declared schema, partition values keep their declared types (a
    ``date_id`` stays a string).  A table that does not exist yet reads as empty.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def read_partitions(spark: SparkSession, root: str, schema: T.StructType, col: str, values) -> DataFrame:
    """Read only the folders of the given partition values of a table.

    Listing just those folders keeps a daily rebuild's cost independent of the
    table's history; ``basePath`` keeps the partition column in the rows.
    Values without a folder are skipped.
    """
    paths = [f"{root}/{partition_dir(col, v)}" for v in values]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of `path` (hidden `_` and `.` ones skipped)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the data files directly in `path`; none where it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return set()
    names = {st.getPath().getName() for st in fs.listStatus(p) if st.isFile()}
    return {n for n in names if not n.startswith(("_", "."))}


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs_path(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def hide_partition(spark: SparkSession, root: str, part_dir: str) -> str:
    """Rename ``root/part_dir`` so that readers skip it; its files stay for recovery."""
    # Spark skips folders starting with "_" only when their name holds no "=".
    flat = part_dir.replace("=", "-").replace("/", "-")
    hidden = f"{root}/_replaced-{uuid.uuid4().hex[:8]}-{flat}"
    rename(spark, f"{root}/{part_dir}", hidden)
    return hidden


def partition_dir(col: str, value) -> str:
    """Hive-style folder name of one partition value (NULL as the default partition)."""
    if value is None:
        return f"{col}={NULL_PARTITION}"
    return f"{col}={value}"
