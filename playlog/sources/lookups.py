"""The region lookup: two-letter region codes and their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("stateCode", T.StringType()), T.StructField("stateName", T.StringType()),
])


def strip_ws(c) -> F.Column:
    """Remove surrounding white space of any kind (not just blanks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_state_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the region lookup from a CSV file with a header row."""
    return spark.read.csv(path, header=True, schema=STATE_SCHEMA)


def state_lookup(codes: DataFrame) -> DataFrame:
    """The lookup as joined: codes trimmed of surrounding white space.

    A code written with padding (``"NC "``) would otherwise never match.  If two
    rows trim to the same code, the smaller name is kept, so the join can never
    multiply an event.
    """
    return (
        codes.select(strip_ws("stateCode").alias("stateCode"), F.col("stateName"))
        .where(F.col("stateCode").isNotNull())
        .groupBy("stateCode")
        .agg(F.min("stateName").alias("stateName"))
    )
