"""Stock rules and arithmetic helpers shared by several reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)


def stock_status(stock: Column, min_stock: Column) -> Column:
    """Return ALERT at exactly zero stock, WARNING below the minimum, else OK; null if either input is null.

    Negative stock indicates a bookkeeping error rather than a stockout, so it is a WARNING.
    """
    return (
        when((stock == 0) & min_stock.isNotNull(), "ALERT")
        .when(stock < min_stock, "WARNING")
        .when(stock >= min_stock, "OK")
    )


def is_issue() -> Column:
    """Check whether a movement is a goods issue (outbound for use or sale)."""
    return col("movement_type") == "OUT"


def quantity() -> Column:
    """Return the signed quantity as a bigint, so that negating the minimum 32-bit value cannot overflow."""
    return col("quantity").cast("bigint")


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over a group's rows that match the condition, returning 0 if none do."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. Exact for all 64-bit values."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def exact_fraction(fraction: float | Fraction) -> Fraction:
    """Convert a float to the rational number it approximates, e.g. 0.8 to 4/5."""
    return Fraction(fraction).limit_denominator(1_000_000)


def ceil_fraction_of(count: Column, fraction: float | Fraction) -> Column:
    """Compute ``ceil(fraction * count)`` with integer arithmetic; in floating point, ``ceil(0.07 * 100)`` is 8."""
    ratio = exact_fraction(fraction)
    return floor_div(
        count.cast("bigint") * ratio.numerator + (ratio.denominator - 1),
        ratio.denominator,
    )
