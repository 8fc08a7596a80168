"""Parse dates and instants from the timestamp strings that devices send.

Malformed input yields null instead of failing the job. All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PREFIX_PATTERN = rf"\A *{_DATE_PATTERN}(?:[T ]|\z)"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,3}}Z?\z"
)


def parse_event_day(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date from the start of the trimmed string, without time zone conversion."""
    return F.when(
        text.rlike(_DATE_PREFIX_PATTERN),
        F.substring(F.ltrim(text), 1, 10).try_cast("date"),
    )


def parse_instant(text: Column) -> Column:
    """Parse a string such as `2024-03-20T08:15:30.250Z` as a UTC timestamp.

    The separator may be `T` or a space, the `Z` is optional, and fractional seconds must have one to three digits.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), _cast_to_utc(text))


def parse_day_and_instant(text: Column) -> Column:
    """Parse a string into a struct of `day` and `instant`. Well-formed input needs one regex match instead of two."""
    well_formed = F.struct(
        F.substring(text, 1, 10).try_cast("date").alias("day"),
        _cast_to_utc(text).alias("instant"),
    )
    fallback = F.struct(
        parse_event_day(text).alias("day"),
        F.lit(None).cast("timestamp_ltz").alias("instant"),
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), well_formed).otherwise(fallback)


def _cast_to_utc(text: Column) -> Column:
    return (
        F.when(text.endswith("Z"), text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp_ltz")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def day_type(day: Column | str) -> Column:
    """Return 0 for weekdays, 1 for Saturday and 2 for Sunday, since each has a different occupancy pattern."""
    return F.greatest(F.weekday(day) - 4, F.lit(0))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of the given UTC day."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)) // timedelta(seconds=1)))
