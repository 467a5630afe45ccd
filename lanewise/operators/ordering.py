"""Global window functions that avoid moving the whole table to a single partition.

Rows are range-partitioned into slices of roughly equal size, using sampled rows as boundaries. The
boundaries use all the order columns, so a hot key or a burst of duplicates is spread over as many
slices as needed. Each slice is sorted independently and combined with a summary of the preceding
slices. Sampling affects only the boundaries, never the result.

The order columns must be non-null integers or strings that together uniquely identify a row.
"""

import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MIN_ROWS_PER_SLICE = 20_000
_SLICES_PER_TASK = 4
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 20


def choose_slice_boundaries(
    rows: DataFrame, order: Sequence[str], n_slices: int | None
) -> list[Row]:
    """Sample the rows to choose an inclusive upper boundary for every slice except the last."""
    n_rows = rows.count()
    if n_slices is None:
        n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_slices = min(
            n_rows // _MIN_ROWS_PER_SLICE, n_tasks * _SLICES_PER_TASK, MAX_SLICES
        )
    if n_slices < 2 or n_rows == 0:
        return []
    fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows)
    sample = sorted(
        rows.sample(fraction, seed=0).collect(), key=operator.itemgetter(*order)
    )
    end_offsets = sorted(
        {len(sample) * i // n_slices for i in range(1, n_slices)} - {0}
    )
    return [sample[offset - 1] for offset in end_offsets]


def _boundaries_to_literal(boundaries: list[Row], schema: StructType) -> Column:
    """Build a literal array of structs without making a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([row.asDict() for row in boundaries])), ArrayType(schema)
    )


def assign_slices(
    rows: DataFrame, order: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add ``slice``, the number of boundaries before the row, using an unrolled binary search."""
    boundary_array = _boundaries_to_literal(boundaries, rows.select(*order).schema)
    rows = rows.withColumn("slice", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = F.col("slice") + (1 << bit)
        past_boundary = F.get(boundary_array, candidate - 1) < F.struct(*order)
        rows = rows.withColumn(
            "slice", F.when(past_boundary, candidate).otherwise(F.col("slice"))
        )
    return rows


def with_slice(
    rows: DataFrame, order: Sequence[str], n_slices: int | None = None
) -> DataFrame:
    """Add ``slice``, the zero-based index of the row's range partition over ``order``."""
    return assign_slices(
        rows, order, choose_slice_boundaries(rows.select(*order), order, n_slices)
    )


def with_previous_row(
    rows: DataFrame, order: Sequence[str], n_slices: int | None = None
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in ``order``, with a single shuffle.

    The first row of a slice is preceded by a boundary row, which has already been collected.
    """
    boundaries = choose_slice_boundaries(rows, order, n_slices)
    lagged_row = F.lag(F.struct(*rows.columns)).over(
        Window.partitionBy("slice").orderBy(*order)
    )
    boundary_row = F.get(
        _boundaries_to_literal(boundaries, rows.schema), F.col("slice") - 1
    )
    sliced = assign_slices(rows, order, boundaries)
    return sliced.select(
        *rows.columns, F.coalesce(lagged_row, boundary_row).alias("previous")
    )


def _with_running_aggregate(
    rows: DataFrame,
    order: Sequence[str],
    values: dict[str, Column],
    n_slices: int | None,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    boundaries = choose_slice_boundaries(rows.select(*order), order, n_slices)
    sliced = assign_slices(rows, order, boundaries)
    window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = sliced.withColumns(
        {name: agg_fn(v).over(window) for name, v in values.items()}
    )
    if not boundaries:
        return partials.drop("slice")

    totals = sliced.groupBy("slice").agg(
        *(agg_fn(v).alias(name) for name, v in values.items())
    )
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = F.struct(
        *(agg_fn(F.col(name)).over(preceding_slices).alias(name) for name in values)
    )
    # Safe to broadcast: one row per slice, so at most MAX_SLICES rows.
    prefix_totals = F.broadcast(totals.select("slice", prefix.alias("carried")))
    return (
        partials.join(prefix_totals, "slice")
        .withColumns(
            {name: combine_fn(F.col(name), F.col("carried")[name]) for name in values}
        )
        .drop("slice", "carried")
    )


def with_running_max(
    rows: DataFrame,
    order: Sequence[str],
    values: dict[str, Column],
    n_slices: int | None = None,
) -> DataFrame:
    """Add the running maximum of each of ``values``, including the current row."""
    return _with_running_aggregate(rows, order, values, n_slices, F.max, F.greatest)


def with_running_sum(
    rows: DataFrame,
    order: Sequence[str],
    values: dict[str, Column],
    n_slices: int | None = None,
) -> DataFrame:
    """Add the running sum of each of the non-null ``values``, including the current row."""

    def add_prefix_sum(partial_sum: Column, prefix_sum: Column) -> Column:
        return partial_sum + F.zeroifnull(prefix_sum)

    return _with_running_aggregate(rows, order, values, n_slices, F.sum, add_prefix_sum)
