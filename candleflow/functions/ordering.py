"""Exact two-part orderings packed into one decimal.

``min_by``/``max_by`` over a struct ordering keep a struct in the aggregation
buffer, which forces a sort-based aggregation. Packing ``(major, minor)``
into one DECIMAL(38,0) keeps the same order exactly and leaves a buffer Spark
can update in place, so the aggregation stays hash-based with map-side
combine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY = "decimal(38,0)"
# Offsets that map signed minors onto [0, 10^digits).
_LONG_OFFSET = 2**63
_INT_OFFSET = 2**31


def _decimal(value: int) -> Column:
    # literal beyond BIGINT, written as decimal text
    return F.lit(str(value)).cast(_KEY)


def _pack(major: Column, minor: Column, offset: int, digits: int) -> Column:
    return major.cast(_KEY) * _decimal(10**digits) + (minor.cast(_KEY) + _decimal(offset))


def time_then_long(ts: Column, seq: Column) -> Column:
    """Order by timestamp (microseconds), then by a BIGINT."""
    return _pack(F.unix_micros(ts), seq, _LONG_OFFSET, 20)


def long_then_int(major: Column, minor: Column) -> Column:
    """Order by a BIGINT of at most 28 digits, then by an INT."""
    return _pack(major, minor, _INT_OFFSET, 10)


def time_then_int(ts: Column, minor: Column) -> Column:
    """Order by timestamp (microseconds), then by an INT."""
    return long_then_int(F.unix_micros(ts), minor)
