"""Removing passages that repeat across documents, whole lines at a time.

A window is a run of lines that holds just about `min_words` words; lines without a word
are passed over.  Its fingerprint is its smallest line hash.  Windows are joined by
fingerprint and verified by a hash of their content, so that a line which many texts
share never pairs them up.  A match is extended both ways by the matches of the windows
next to it, and the run of lines that they cover is deleted where it occurs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.llm.tables import read_table, stored

# Repeated runs with fewer words stay: short lines recur by chance.
MIN_WORDS = 20

# A passage with so many windows is too much for one task, and at most `MOST_COMMON` passages are.
COMMON_WINDOWS = 10_000
MOST_COMMON = 50_000


def _key(doc_id: Column, text: Column) -> Column:
    """Identifies a document; rows that repeat both id and text are one document."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Smallest runs of whole lines with `min_words` words, from each first line on and up to each last line."""
    lines = (
        docs.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("doc", "at", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"\S+")).cast("bigint").alias("words"))
        .where("words > 0")
        .repartition("doc")
        .dropDuplicates(["doc", "at"])
    )
    in_order = Window.partitionBy("doc").orderBy("at")
    lines = lines.withColumn("upto", F.sum("words").over(in_order)).withColumn("before", F.col("upto") - F.col("words"))
    # `before` and `upto` rise from line to line, so a range of words is a run of lines.
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc").orderBy("upto").rangeBetween(1 - min_words, 0)
    run = lambda name, over: F.struct(
        F.min("at").over(over).alias("first"),
        F.max("at").over(over).alias("last"),
        F.min("hash").over(over).alias("fingerprint"),
        F.xxhash64(F.collect_list("hash").over(over)).alias("content"),
        F.sum("words").over(over).alias("words"),
    ).alias(name)
    runs = lines.select("doc", run("ahead", ahead), run("behind", behind))
    return (
        runs.select("doc", F.explode(F.array("ahead", "behind")).alias("w"))
        .select("doc", "w.*")
        .where(F.col("words") >= min_words)
        .drop("words")
        .dropDuplicates(["doc", "first", "last"])
    )


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines to delete: `doc` (id and text hash) with `runs`, an array of (first, last) line numbers from 0."""
    keyed = docs.where(F.col(text).isNotNull()).select(
        _key(F.col(doc_id), F.col(text)).alias("doc"), F.col(text).alias("text")
    )
    windows = stored(_windows(keyed, min_words), "line-windows")
    place = ["fingerprint", "content"]
    here = F.struct("doc", "first", "last")
    # Counted as the table lies, so that a passage in very many texts is combined before the shuffle.
    repeated = stored(
        windows.groupBy(*place).agg(F.min(here).alias("origin"), F.count("*").alias("n")).where("n > 1"), "repeated-windows"
    )
    # Passages with this many windows go to all executors: there are no more than MOST_COMMON of them.
    many = max(COMMON_WINDOWS, windows.count() // MOST_COMMON + 1)
    common = windows.join(F.broadcast(repeated.where(F.col("n") >= many)), place, "left")
    rare = common.where("origin IS NULL").drop("origin", "n").join(repeated.where(F.col("n") < many), place)
    # The first occurrence stays whole: what overlaps it is no repeat.
    begins_later = (F.col("doc") > F.col("origin.doc")) | (
        (F.col("doc") == F.col("origin.doc")) & (F.col("first") > F.col("origin.last"))
    )
    later = common.where("origin IS NOT NULL").unionByName(rare).where(begins_later).select("doc", "first", "last")
    # Windows that overlap or touch grow into one run.
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("opens", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy("doc", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with the columns `row` (all input columns), `text` (what is left) and `deleted_lines`.

    The first occurrence of a run, by id and then by line, stays.  Null and empty
    texts, and texts without a repeated run, come back as they are.  Rows that repeat
    both id and text count as one document and are treated alike; a null id sorts
    first.  Other columns are carried in `row` whatever their names are.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), _key(F.col(doc_id), F.col(text)).alias("doc")
    )
    marked = rows.join(repeated_runs(docs, doc_id, text, min_words), "doc", "left")
    inside = lambda at: F.exists("runs", lambda run: at.between(run["first"], run["last"]))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~inside(at)), "\n")
    count = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return marked.select(
        "row",
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("deleted_lines"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or line already has."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "text", "deleted_lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from `text`; documents of which nothing is left go."""
    cleaned = drop_repeated_lines(docs).where("deleted_lines = 0 OR text RLIKE '[^ \\n]'")
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    changed = F.col("deleted_lines") > 0
    return cleaned.select(
        *(
            F.when(changed, values[c]).otherwise(F.col("row")[c]).alias(c) if c in values else F.col("row")[c].alias(c)
            for c in docs.columns
        )
    )
