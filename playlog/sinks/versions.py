"""Several tables published together, one complete version after another.

Data files are never changed or moved.  Every write adds new partition folders,

    <root>/<table>/date_id=2026-03-02/write=<id>/part-....parquet

and a version is one small file that names, for every table, the folders of each of its
partitions.  Publishing puts that file in place by a single rename.  Until then readers
see the version before, whatever has been written and wherever a job may have stopped.
Older versions stay readable, as their folders are still there.

``Versions`` finds published versions, ``Version`` reads the tables of one, and
``Versions.change`` opens a ``Change`` to write the next.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.sinks.lake import NULL_PARTITION, _fs_path, file_names, path_exists, rename

WRITE_COLUMN = "write"
_PLACE = [T.StructField("partition", T.StringType()), T.StructField(WRITE_COLUMN, T.StringType())]


class Version:
    """The tables as one version has them: for every table, the writes that hold each partition."""

    def __init__(self, spark: SparkSession, root: str, number: int, tables: dict[str, dict[str, list[str]]]) -> None:
        self.spark, self.root, self.number, self.tables = spark, root, number, tables

    def partitions(self, table: str) -> list[str]:
        """Partition folders of a table, such as ``date_id=2026-03-02``."""
        return sorted(self.tables.get(table, {}))

    def folders(self, table: str, wanted: Callable[[str], bool] = lambda partition: True, newest: bool = False) -> list[str]:
        held = self.tables.get(table, {})
        return [
            "/".join(filter(None, [self.root, table, partition, f"{WRITE_COLUMN}={write}"]))
            for partition in sorted(held)
            if wanted(partition)
            for write in held[partition][-1 if newest else 0 :]
        ]

    def read(self, table: str, schema: T.StructType, wanted: Callable[[str], bool] = lambda partition: True,
             newest: bool = False) -> DataFrame:
        """Rows of a table, or only of the partitions that `wanted` picks; a table never written is empty.

        With `newest`, only the rows that the last write to each partition brought.
        """
        folders = self.folders(table, wanted, newest)
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders)
        return rows.select(*schema.fieldNames())


class Change(Version):
    """The next version while it is written.  Its own reads see what it has written so far."""

    def write(self, table: str, df: DataFrame, partition_cols: Iterable[str] = (), replaces: Iterable[str] = (),
              append: bool = False, rebalance: bool = True) -> list[str]:
        """Store `df` in place of the partitions it has rows for and of those named in `replaces`.

        With `append` its rows come on top of what these partitions hold.  `rebalance`
        deals the rows out so that each partition gets a few well-sized files.  Returns the
        partitions that were written.
        """
        columns = list(partition_cols)
        write = uuid.uuid4().hex[:12]
        rows = (df.hint("rebalance", *columns) if columns and rebalance else df).withColumn(WRITE_COLUMN, F.lit(write))
        rows.write.mode("append").partitionBy(*columns, WRITE_COLUMN).parquet(f"{self.root}/{table}")
        held = dict(self.tables.get(table, {}))
        for partition in replaces:
            held.pop(partition, None)
        written = self._written(table, len(columns), write)
        held.update({p: [*(held.get(p, []) if append else []), write] for p in written})
        self.tables[table] = held
        return written

    def _written(self, table: str, depth: int, write: str) -> list[str]:
        fs, pattern = _fs_path(self.spark, "/".join([self.root, table, *["*"] * depth, f"{WRITE_COLUMN}={write}"]))
        found = []
        for status in fs.globStatus(pattern) or []:
            parts = status.getPath().toUri().getPath().split("/")
            found.append("/".join(parts[len(parts) - 1 - depth : -1]))
        return found


class Versions:
    """The published versions below `root`, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._list = f"{self.root}/_versions"

    def numbers(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in file_names(self.spark, self._list))

    def version(self, number: int) -> Version:
        fs, path = _fs_path(self.spark, f"{self._list}/{number:010d}.json")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(self.spark, self.root, number, json.loads(text))

    def latest(self) -> Version:
        """The last complete version; before the first one, number 0 without tables."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else Version(self.spark, self.root, 0, {})

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Write tables and publish them together at the end; after an error nothing is published.

        A change that leaves all tables as they were publishes no version.  Of two changes
        made at the same time, the later one to finish fails.
        """
        before = self.latest()
        change = Change(self.spark, self.root, before.number + 1, dict(before.tables))
        yield change
        if change.tables != before.tables:
            self._publish(change)

    def _publish(self, change: Change) -> None:
        target = f"{self._list}/{change.number:010d}.json"
        # Names that begin with a dot are skipped when versions are listed.
        draft = f"{self._list}/.{uuid.uuid4().hex}"
        fs, path = _fs_path(self.spark, draft)
        out = fs.create(path, False)
        out.write(bytearray(json.dumps(change.tables).encode()))
        out.close()
        if path_exists(self.spark, target):
            raise RuntimeError(f"version {change.number} was published by someone else")
        rename(self.spark, draft, target)

    def contents(self, table: str) -> DataFrame:
        """(version, partition, write) of every published version: which folders its table consists of."""
        rows = [
            (number, partition, write)
            for number in self.numbers()
            for partition, writes in self.version(number).tables.get(table, {}).items()
            for write in writes
        ]
        return self.spark.createDataFrame(rows, "version int, partition string, write string")

    def all_written(self, table: str, schema: T.StructType, partition_cols: Iterable[str]) -> DataFrame:
        """Every row ever written to a table, with the `partition` and `write` that say which versions have it."""
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], T.StructType([*schema.fields, *_PLACE]))
        rows = self.spark.read.schema(T.StructType([*schema.fields, _PLACE[1]])).parquet(f"{self.root}/{table}")
        parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(NULL_PARTITION))) for c in partition_cols]
        return rows.withColumn("partition", F.concat_ws("/", *parts))
