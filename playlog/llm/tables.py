"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import new_work_dir

# Ids are eight bytes each, so this many of them are at most 8 MB in a broadcast.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared work folder and return the written table.

    Later reads then start from files that every executor can reach, so a lost
    executor costs a re-read and not the whole job before it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of `df` whose `column` is in `ids`, a table of distinct bigint ids.

    Few ids are broadcast, which saves shuffling the texts of `df`; more than
    `BROADCAST_IDS` go through an ordinary join with the same result.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")


def crc_fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document: crc32 of its id as text, modulo 5; fold 0 is held out of all training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
