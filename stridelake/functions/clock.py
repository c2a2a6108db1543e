"""Arithmetic on epoch milliseconds.

Device clocks can report arbitrary values, so times are never cast to timestamps or doubles, and
every function here is exact for any 64-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
EARLIEST_MS, LATEST_MS = -(2**63), 2**63 - 1


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def epoch_day(time_col: Column | str) -> Column:
    """Return the number of UTC days since the epoch."""
    return floor_div(time_col, DAY_MS)


def is_on_day(time_col: str, day: int) -> Column:
    """Check whether a time falls on a UTC day, using a range predicate that supports data skipping."""
    start_ms = day * DAY_MS
    return F.col(time_col).between(
        max(start_ms, EARLIEST_MS), min(start_ms + DAY_MS - 1, LATEST_MS)
    )


def time_bucket(time_col: Column | str, bits: int) -> Column:
    """Return the index of the ``2 ** bits`` millisecond bucket that contains a time."""
    return F.shiftright(time_col, bits)


def time_buckets_in_range(time_col: str, bits: int, before: int, after: int) -> Column:
    """Return the array of bucket indices covering ``time_col - before`` through ``time_col + after``."""
    bucket = time_bucket(time_col, bits)
    offset = F.pmod(time_col, 1 << bits)
    return F.sequence(
        bucket + time_bucket(offset - before, bits),
        bucket + time_bucket(offset + after, bits),
    )
