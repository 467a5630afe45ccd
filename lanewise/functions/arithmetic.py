"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_long(value: str | int | Column) -> Column:
    """Cast a column or literal to a 64-bit integer to avoid overflow in sums and differences."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("long")


def truncating_div(dividend: str | Column, divisor: str | int | Column) -> Column:
    """Divide two integers, truncating toward zero."""
    return F.call_function("div", as_long(dividend), as_long(divisor))


def ceil_div(dividend: str | Column, divisor: str | int | Column) -> Column:
    """Divide two positive integers, rounding up."""
    return truncating_div(as_long(dividend) + as_long(divisor) - 1, divisor)


def clamp(value: str | Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
