"""Aggregates whose results do not depend on partitioning. All support map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ceil_div, truncating_div
from lanewise.functions.clock import HOUR


def first_by_arrival(value: str | Column) -> Column:
    """Return the value from the group's row with the lowest ``seq``, even if the value is null."""
    return F.min_by(value, "seq")


def last_by_arrival(value: str | Column) -> Column:
    """Return the value from the group's row with the highest ``seq``, even if the value is null."""
    return F.max_by(value, "seq")


def report_count() -> Column:
    """Return the row count, aliased as ``n_reports``."""
    return F.count("*").alias("n_reports")


def vehicle_count() -> Column:
    """Return the exact count of distinct non-null vehicle ids, aliased as ``n_vehicles``."""
    return F.count_distinct("vid").alias("n_vehicles")


def truncated_mean(value: str | Column) -> Column:
    """Return the mean of the non-null integers, truncated toward zero (70 and 71 give 70)."""
    return truncating_div(F.sum(value), F.count(value))


def top_ranked_row(columns: list[str], order_by: list[Column]) -> Column:
    """Return a struct of ``columns`` from the group's first row when sorted by ``order_by``."""
    return F.min_by(F.struct(*columns), F.struct(*order_by))


def seconds_per_mile() -> Column:
    """Return seconds per mile at the group's mean speed, rounded up. Speeds must be positive."""
    return ceil_div(F.count("spd") * HOUR, F.sum("spd"))
