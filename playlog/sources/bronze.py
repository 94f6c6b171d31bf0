"""Bronze: events as collected, read under each kind's declared schema.

Bronze arrives in two shapes:

* JSON lines, one event object per line (``read_bronze_json``).  Fields are
  matched by exact name; a missing or mistyped field reads as NULL and a
  malformed line becomes an all-NULL row (permissive mode).
* Collector envelopes written by the ingest stream (``read_bronze_envelopes``):
  one JSON record per line with ``line_id``, ``arrived_at`` and the raw
  ``line``, stored under ``kind=<kind>/landing_date=<day>``.  The raw line is
  parsed with the same declared schema.

Typed tables that already hold the declared fields (the collector's Parquet
exports) are brought to the same shape by ``bronze_from_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.jsonlines import INTEGER_VARIANT_TYPES, trimmed
from playlog.functions.time import landing_date
from playlog.specs import spec_for

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_bronze_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read JSON-lines bronze of one kind under its declared schema."""
    spec = spec_for(kind)
    return spark.read.schema(spec.schema).option("mode", "PERMISSIVE").json(path)


# A number as a field's value, with all before it since the last one.  Strings are passed over whole.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_FIELD = rf'\G((?:[^"]++|{_STRING}(?!\s*:\s*-?\d))*+{_STRING}\s*:\s*)(-?\d[0-9.eE+-]*)'


def _decoded(value, text, data_type: T.DataType):
    """One field's value under its declared type; NULL when the JSON value is of another type.

    `value` is the field as a variant, which tells JSON types apart, and `text` as a
    string, which keeps strings as they are and numbers and booleans as they were written.
    """
    if isinstance(data_type, T.StringType):
        return text
    json_type = F.schema_of_variant(value)
    fits = {T.BooleanType(): json_type == "BOOLEAN", T.DoubleType(): json_type.rlike("^(DECIMAL|DOUBLE|FLOAT)")}
    is_integer = json_type.isin(*INTEGER_VARIANT_TYPES)
    accepted = fits.get(data_type, F.lit(False))
    if not isinstance(data_type, T.BooleanType):
        accepted = accepted | is_integer
    return F.when(accepted, F.try_variant_get(value, "$", data_type.simpleString()))


def parse_lines(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Read raw JSON text as the kind's declared columns, keeping other columns.

    Every field is read on its own: whole-number fields take JSON integers that fit,
    other numbers any JSON number, `success` true or false, and text fields strings
    unchanged or numbers and booleans as written.  Names match by exact case.  Missing
    fields and values of another type give NULL without losing the row.
    """
    spec = spec_for(kind)
    text = trimmed(line_col)
    as_variant = ", ".join(f"`{n}`: variant" for n, t in spec.fields if not isinstance(t, T.StringType))
    as_text = ", ".join(f"`{n}`: string" for n, t in spec.fields if isinstance(t, T.StringType))
    values = F.from_json(text, f"struct<{as_variant}>")
    # Numbers are put in quotes first, or the parser would write them anew.
    texts = F.from_json(F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"'), f"struct<{as_text}>")
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*[_decoded(values[n], texts[n], t).alias(n) for n, t in spec.fields], *keep)


def read_bronze_envelopes(spark: SparkSession, root: str, kind: str, landing_dates=None) -> DataFrame:
    """Read ingested envelopes of one kind, optionally only some landing days.

    The day filter is on partition columns, so only those folders are listed.
    Returns the declared fields plus ``arrived_at`` and ``landing_date``.
    """
    spec = spec_for(kind)
    schema = T.StructType(ENVELOPE_SCHEMA.fields + [
        T.StructField("kind", T.StringType()), T.StructField("landing_date", T.DateType()),
    ])
    df = spark.read.schema(schema).json(root).where(F.col("kind") == spec.kind)
    if landing_dates is not None:
        df = df.where(F.col("landing_date").isin([str(d) for d in landing_dates]))
    return parse_lines(df.select("line", "arrived_at", "landing_date"), kind)


def bronze_from_table(df: DataFrame, kind: str) -> DataFrame:
    """Bring a typed event table to the declared bronze shape of `kind`.

    Declared fields are taken by name and cast to the declared type (a column
    the table lacks reads as NULL); ``landing_date`` is the UTC day of
    ``arrived_at`` when the table has one.  Other columns are dropped.
    """
    spec = spec_for(kind)
    present = set(df.columns)
    cols = [
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, t in spec.fields
    ]
    if "arrived_at" in present:
        cols += [F.col("arrived_at"), landing_date("arrived_at").alias("landing_date")]
    return df.select(*cols)
