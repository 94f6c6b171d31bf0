"""Time arithmetic on epoch-millisecond event times.

Every function is a built-in Spark expression and independent of the session
time zone: days and hours are UTC, computed by integer arithmetic rather than
by timestamp formatting, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms, unit_ms: int) -> Column:
    """Start of the `unit_ms` bucket holding epoch-ms `ms` (NULL stays NULL)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(unit_ms))


def hour_start(ms) -> Column:
    """Start of the UTC hour, epoch ms."""
    return floor_to(ms, HOUR_MS)


def epoch_day(ms) -> Column:
    """Whole UTC days since 1970-01-01 as an int."""
    return ((floor_to(ms, DAY_MS)) / F.lit(DAY_MS)).cast("int")


def utc_date(ms) -> Column:
    """UTC calendar day of epoch ms as a DATE."""
    return F.date_from_unix_date(epoch_day(ms))


def date_id(ms) -> Column:
    """UTC calendar day of epoch ms as 'yyyy-MM-dd'; NULL for NULL."""
    return utc_date(ms).cast("string")


def date_id_in_zone(ms, zone: str) -> Column:
    """Calendar day of epoch ms in another zone, as 'yyyy-MM-dd'."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_millis(_col(ms)).cast("timestamp_ntz"))
    return F.to_date(local).cast("string")


def timestamp_utc_date(ts) -> Column:
    """UTC calendar day of a TIMESTAMP column, as a DATE, in any session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def timestamp_millis_of(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (truncating microseconds)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def landing_date(arrived_at="arrived_at") -> Column:
    """Landing day: the UTC day a row reached the collector, as a DATE."""
    return timestamp_utc_date(arrived_at)

