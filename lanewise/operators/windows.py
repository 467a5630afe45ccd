"""Tumbling event-time windows for batch and streaming DataFrames.

Windows are aligned to time 0, start-inclusive and end-exclusive. Empty windows produce no rows.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import as_long
from lanewise.functions.clock import event_time, period_start


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp at which the report was made."""
    return reports.withColumn("event_time", event_time())


def assign_windows(
    reports: DataFrame, window_s: int, watermark_delay_s: int = 0
) -> DataFrame:
    """Add ``window_start`` in seconds.

    A stream also gets a watermark ``watermark_delay_s`` behind its latest event time. Aggregations
    using :func:`group_by_window` then emit a window once the watermark has passed its end.
    """
    if window_s <= 0:
        raise ValueError(f"a window must last at least a second, not {window_s}")
    windowed = reports.withColumn("window_start", period_start(window_s))
    if not reports.isStreaming:
        return windowed
    # Spark's watermark starts at 0 and would drop negative event times, so shift the watermark
    # column forward by a whole number of windows.
    offset_s = (2**31 // window_s + 1) * window_s
    return (
        windowed.withColumn("clock", event_time(as_long("time_s") + offset_s))
        .withWatermark("clock", f"{watermark_delay_s} seconds")
        .withColumn("window", F.window("clock", f"{window_s} seconds"))
    )


def group_by_window(windowed: DataFrame, *keys) -> GroupedData:
    """Group by window and ``keys``. Supports chained aggregations, including on streams."""
    window_cols = (
        ["window_start", "window"] if windowed.isStreaming else ["window_start"]
    )
    return windowed.groupBy(*window_cols, *keys)


def group_by_tumbling_window(reports: DataFrame, window_s: int, *keys) -> GroupedData:
    """Assign tumbling windows, then group by window and ``keys``."""
    return group_by_window(assign_windows(reports, window_s), *keys)


def sort_by_window(results: DataFrame) -> DataFrame:
    """Sort each partition by ``window_start`` and drop it, so each output file is in time order."""
    return results.sortWithinPartitions("window_start").drop("window_start")
