"""Detect late reports, which arrived after their window had closed.

A window closes when the first report of any later window arrives. That depends only on the first
arrival in each window, so the reports are aggregated and joined but never sorted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from lanewise.operators.windows import assign_windows, group_by_window
from lanewise.storage import cached


def first_later_arrival(time_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return the minimum ``seq`` among rows in the same partition with a greater ``time_col``.

    Use this on data already aggregated to a few rows per time value, so that the row count scales
    with the time range rather than the traffic volume.
    """
    latest_first = Window.partitionBy(*partition_cols).orderBy(
        F.col(time_col).cast("long").desc()
    )
    return F.min("seq").over(latest_first.rangeBetween(Window.unboundedPreceding, -1))


@contextmanager
def judged_for_lateness(reports: DataFrame, window_s: int) -> Iterator[DataFrame]:
    """Yield the reports with ``window_start``, ``closed_by_seq`` and ``is_late``.

    ``closed_by_seq`` is the ``seq`` that closed the report's window, or null for the latest window.
    """
    windowed = assign_windows(reports, window_s)
    first_arrivals = group_by_window(windowed).agg(F.min("seq").alias("seq"))
    closed_by = first_later_arrival("window_start").alias("closed_by_seq")
    cutoffs = first_arrivals.select("window_start", closed_by)
    is_late = F.expr("(seq > closed_by_seq) IS TRUE")

    if 2**32 // window_s < MAX_BROADCAST_ROWS:
        # 32-bit timestamps keep the window count under the broadcast limit, so skip the count job.
        yield windowed.join(F.broadcast(cutoffs), "window_start").withColumn(
            "is_late", is_late
        )
    else:
        with cached(cutoffs):
            yield join_lookup(windowed, cutoffs, ["window_start"]).withColumn(
                "is_late", is_late
            )
