"""Compaction: rewrite partitions of a table grown by small appends into few files.

All partitions are rewritten by one Spark job and published as one version, so a reader
sees either the old or the new files, never a mix and never a day without rows.  Rows
are unchanged as a multiset.  Earlier versions keep the small files.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.sinks.lake import NULL_PARTITION, _fs_path, file_names
from playlog.sinks.versions import Version, Versions

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def partition_files(version: Version, table: str) -> dict[str, tuple[int, int]]:
    """Files and bytes of each partition (metadata only)."""
    out = {}
    for partition in version.partitions(table):
        folders = version.folders(table, lambda p: p == partition)
        sizes = []
        for folder in folders:
            fs, path = _fs_path(version.spark, folder)
            sizes.append(int(fs.getContentSummary(path).getLength()))
        out[partition] = sum(len(file_names(version.spark, f)) for f in folders), sum(sizes)
    return out


def compact_partitions(lake: Versions, table: str, schema: T.StructType, partition_col: str = "date_id",
                       target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> dict[str, int]:
    """Rewrite every partition that has more files than its size needs at `target_file_bytes` each.

    Returns the number of files of each rewritten partition.  Rows are spread over them by
    a hash of the whole row, which is deterministic, so a retried task writes the same rows.
    """
    with lake.change() as change:
        found = partition_files(change, table)
        needed = {p: max(1, math.ceil(size / target_file_bytes)) for p, (_, size) in found.items()}
        plan = {p: n for p, n in needed.items() if found[p][0] > n}
        if plan:
            values = [(None if p.endswith(NULL_PARTITION) else p.split("=", 1)[1], n) for p, n in plan.items()]
            files = change.spark.createDataFrame(values, "_p string, _files int")
            rows = change.read(table, schema, plan.__contains__)
            keyed = rows.join(F.broadcast(files), rows[partition_col].eqNullSafe(files["_p"]))
            bucket = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
            spread = keyed.withColumn("_bucket", bucket).repartition(sum(plan.values()), partition_col, "_bucket")
            change.write(table, spread.select(*rows.columns), [partition_col], rebalance=False)
    return plan
