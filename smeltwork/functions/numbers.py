"""Percentages and other ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column, denominator: Column, scale: int | None = 2) -> Column:
    """Compute a percentage, rounded half up to `scale` places unless None. A zero denominator gives null."""
    pct = F.try_divide(numerator, denominator) * 100
    return pct if scale is None else F.round(pct, scale)


def whole_percentage(numerator: Column, denominator: Column) -> Column:
    """Compute an integer percentage from two counts, rounding half to even."""
    scaled = numerator.cast("bigint") * 100
    quotient = floor_divide(scaled, denominator)
    twice_remainder = scaled % denominator * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return F.when(denominator > 0, quotient + round_up.cast("int")).cast("int")


def drop_percentage(before: Column, after: Column) -> Column:
    """Compute the unrounded percentage of rows dropped: negative for growth, and 0 if `before` is 0."""
    dropped = before.cast("double") - after
    return F.when(before > 0, dropped / before * 100).when(dropped.isNotNull(), 0.0)


def floor_divide(count: Column, divisor: Column | int) -> Column:
    """Divide a non-negative count using integer division."""
    return F.call_function("div", count, F.lit(divisor))


def to_exact_decimal(count: Column) -> Column:
    """Cast a 64-bit count to decimal to avoid overflow and precision loss in sums and products."""
    return count.cast("decimal(19,0)")
