"""Exactly rounded ratios and their display formats.

Published figures have four decimal places, with ties rounded away from zero. Floating-point arithmetic
can round ties such as 57/800 incorrectly, so values stay decimal until presentation.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)

_DECIMAL_PLACES = 4
_LOW_BITS = 15


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by a count and round once to four decimal places. Return null if the count is zero or null.

    The quotient is first truncated to five decimal places, since the fifth digit alone determines the rounding.
    """
    scale = 10 ** (_DECIMAL_PLACES + 1)
    scaled = numerator.cast("decimal(28,6)") * scale
    divisor = when(denominator != 0, denominator)
    # Decimal division is slow, so use it only as a fallback for values that overflow a long.
    quotient = coalesce(
        *(
            call_function("div", dividend, divisor)
            for dividend in (scaled.try_cast("long"), scaled)
        )
    )
    return F.round(quotient * lit(Decimal(1) / scale), _DECIMAL_PLACES)


def to_microdegrees(coordinate: Column) -> Column:
    """Convert a coordinate to exact integer microdegrees (millionths of a degree)."""
    return rint(coordinate.cast("double") * 1e6).cast("long")


def coordinate_sum(coordinate: Column) -> Column:
    """Return an aggregate expression for the exact sum of up to 10^14 coordinates.

    Summing high-precision decimals is slow, and a very large group would overflow a single long, so the
    high and low bits are summed as separate longs and combined once per group.
    """
    microdegrees = to_microdegrees(coordinate)
    high_sum = F.sum(shiftright(microdegrees, _LOW_BITS))
    low_sum = F.sum(microdegrees.bitwiseAND(2**_LOW_BITS - 1))
    return (high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum) * lit(
        Decimal("0.000001")
    )


def rounded_mean(coordinate: Column) -> Column:
    """Return an aggregate expression for the exact mean of non-null coordinates, rounded once to four decimals."""
    return rounded_ratio(coordinate_sum(coordinate), F.count(coordinate)).cast(
        "decimal(8,4)"
    )


def relative_change(current: Column, prior: Column) -> Column:
    """Return the change as a rounded fraction of `prior` (0.25 is 25%), or null if `prior` is zero or null."""
    return rounded_ratio(current - prior, prior)


def share_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or zero if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows that match the condition, returning zero if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, such as `-3.1%`. Zero has no sign."""
    return concat(
        F.round(fraction.cast("decimal(28,6)") * 100, 1).cast("string"), lit("%")
    )


def format_thousands(count: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(count, 0)
