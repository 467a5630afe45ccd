"""Time bucketing for feed timestamps, in whole seconds.

All arithmetic is 64-bit and rounds down, so it is correct for every 32-bit timestamp, including
negative ones, and does not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import as_long, truncating_div

MINUTE = 60
FIVE_MINUTES = 300
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400


def period_start(period_s: int | Column, time_col: str | Column = "time_s") -> Column:
    """Round ``time_col`` down to a multiple of ``period_s``."""
    seconds = as_long(time_col)
    return seconds - F.pmod(seconds, period_s)


def hour_start(time_col: str | Column = "time_s") -> Column:
    """Return the start of the hour, aliased as ``hour_start``."""
    return period_start(HOUR, time_col).alias("hour_start")


def day_start(time_col: str | Column = "time_s") -> Column:
    """Return the start of the day, aliased as ``day_start``."""
    return period_start(DAY, time_col).alias("day_start")


def hour_of_day(time_col: str | Column = "time_s") -> Column:
    """Return the hour of the day (0 to 23), aliased as ``hour_of_day``."""
    return (
        truncating_div(F.pmod(as_long(time_col), DAY), HOUR)
        .cast("int")
        .alias("hour_of_day")
    )


def periods_covering(period_s: int, start: str | Column, end: str | Column) -> Column:
    """Return an array of the start times of all periods that overlap ``[start, end]``."""
    return F.sequence(
        period_start(period_s, start), period_start(period_s, end), F.lit(period_s)
    )


def event_time(time_col: str | Column = "time_s") -> Column:
    """Convert Unix epoch seconds to a timestamp, aliased as ``event_time``."""
    return F.timestamp_seconds(time_col).alias("event_time")
