"""Small column helpers, all built-in expressions so they stay in generated code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400.0


def _time_of_day(time: Column) -> Column:
    """Seconds since midnight, with their fraction."""
    return (F.hour(time) * 3600 + F.minute(time) * 60
            + F.extract(F.lit("SECOND"), time).cast("double"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``: elapsed seconds over 86,400.

    Both are zone-free timestamps, so no time zone or daylight-saving rule applies;
    the fraction of a day is kept.  Null when either side is null.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.date_diff(end, start) + (
        _time_of_day(end) - _time_of_day(start)) / F.lit(SECONDS_PER_DAY)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or the
    denominator is zero, never an error."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def uniform_hash(seed: int, *cols: str) -> Column:
    """A 53-bit non-negative pseudo-random integer per row, fixed by ``seed`` and
    the row's key columns, so it does not depend on partitioning or order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]), 11)


def left_join_all(base: DataFrame, others: list[DataFrame], on: str | list[str]) -> DataFrame:
    """Left outer joins of ``base`` with each of ``others`` on ``on``.

    ``base`` decides the rows; a key missing from another table leaves that
    table's measures null.
    """
    return reduce(lambda left, right: left.join(right, on=on, how="left"), others, base)
