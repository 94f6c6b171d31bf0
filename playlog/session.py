"""Session-level helpers: the shared work folder and size-checked broadcasts.

Jobs that must materialize intermediate tables, keep streaming checkpoints or
cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``.  It must be shared storage (HDFS, S3A, ...), never a
machine-local folder, because executors can be lost at any time and a
restarted task has to find the files again.  Only a local-mode session with no
setting gets a private folder, which keeps notebooks and tests working.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# A broadcast side is checked against this many rows before it is shipped to
# every executor; above it the join falls back to a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# The values of a broadcast side may take this many bytes as text.
BROADCAST_MAX_BYTES = 128 << 20


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs keep checkpoints and staged tables there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-work-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize `df` into the reliable checkpoint folder and return it.

    Used before overwriting a table that the plan itself reads, and to keep
    iterative plans short.  Reliable checkpoints survive executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(step, items, at_once: int = 8) -> None:
    """Run `step(item)` for every item, `at_once` side by side in threads; Spark schedules their jobs together."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for done in [pool.submit(step, item) for item in items]:
            done.result()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has no more than `max_rows` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


# A side whose planned size is below this many bytes is broadcast without counting it.
PLANNED_SMALL_BYTES = 1 << 20


def planned_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the plan (from file sizes; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows and `max_bytes` bytes (reads at most `max_rows` + 1 rows)."""
    lengths = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    row_bytes = sum(lengths, F.lit(0)).cast("long")
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint for a dimension side, only after its size is checked.

    Lookup tables (region codes, the song catalog) do not grow with event
    volume, but a catalog can still be large.  A side whose planned size is
    tiny is broadcast at once; otherwise its rows and bytes are measured, and
    above either bound the join is left to a shuffle join, where adaptive
    execution splits skewed keys.  ``max_rows=0`` never adds the hint.
    """
    if max_rows > 0 and (planned_bytes(df) <= PLANNED_SMALL_BYTES or fits_broadcast(df, max_rows, max_bytes)):
        return F.broadcast(df)
    return df
