"""Classifying raw collector lines: kind of log file, JSON object test, event time.

All tests are JVM-side expressions, so validating billions of lines is one
scan with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.specs import FILE_TO_KIND

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Valid JSON text that is not an object: an array, a string, a number or a literal.
_NON_OBJECT_JSON = r"(?s)^(\[.*\]|\".*\"|-?\d(.*\d)?|null|true|false)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line) -> Column:
    """The line without surrounding white space."""
    return F.regexp_replace(_col(line), r"^\s+|\s+$", "")


def file_name(path) -> Column:
    """Last segment of a log path: the log file's name."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def kind_of_file(name) -> Column:
    """Event kind of a log file name; NULL for files that are not an event log."""
    expr = F.lit(None).cast("string")
    for f, k in FILE_TO_KIND.items():
        expr = F.when(_col(name) == f, F.lit(k)).otherwise(expr)
    return expr


# A string literal as JSON defines it: no raw control characters, and known escapes only.
_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'


def _strictly_written(text: Column) -> Column:
    """False for text that Spark's lenient parser takes though it is no JSON: other quotes, or several values."""
    outside_strings = F.regexp_replace(text, _STRING, '""')
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return outside_strings.rlike(r"""^(?:[^"']|"")*+$""") & one_value


def object_keys(text) -> Column:
    """Top-level field names when `text` is one JSON object, else NULL.

    Repeated field names are allowed, as in JSON; text after the closing brace
    makes the line invalid.
    """
    text = _col(text)
    return F.when(text.endswith("}") & _strictly_written(text), F.json_object_keys(text))


def is_json_object(text) -> Column:
    return object_keys(text).isNotNull()


def is_json_non_object(text) -> Column:
    """Valid JSON whose value is not an object."""
    text = _col(text)
    return F.try_parse_json(text).isNotNull() & text.rlike(_NON_OBJECT_JSON)


def ts_type(text) -> Column:
    """Variant type name of the top-level ``ts`` (last one wins); NULL when absent."""
    return F.schema_of_variant(F.from_json(_col(text), "struct<ts: variant>")["ts"])


def has_integer_ts(text) -> Column:
    """True when the object's top-level ``ts`` is a JSON integer (a quoted number is not)."""
    return F.coalesce(ts_type(text).isin(*INTEGER_VARIANT_TYPES), F.lit(False))
