"""Epoch conversions used by the candle payloads.

All conversions are exact: epoch nanoseconds do not fit a double, so they are
divided as decimals and never in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column) -> Column:
    """Text made only of decimal digits as BIGINT; anything else is null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def epoch_text_to_long(text: Column) -> Column:
    """Epoch seconds given as text (quoted or not in the JSON) as BIGINT.

    Seconds outside the years 1 to 9999 are null: no timestamp can hold them.
    """
    seconds = text.try_cast("bigint")
    return F.when(seconds.between(-62135596800, 253402300799), seconds)


def nanos_to_micros(nanos: Column) -> Column:
    """Whole microseconds of a non-negative count of nanoseconds."""
    return F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def epoch_nanos_to_timestamp(text: Column) -> Column:
    """Epoch nanoseconds (digits only, as text) as a timestamp cut to microseconds."""
    return F.timestamp_micros(nanos_to_micros(digits_to_long(text)))


def epoch_seconds_to_text(text: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in the session time zone (UTC)."""
    return F.from_unixtime(epoch_text_to_long(text))


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Epoch seconds given as text as a TIMESTAMP."""
    return F.timestamp_seconds(epoch_text_to_long(text))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
