"""Filter predicates for position reports. Nulls never match, and all support Parquet pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import (
    ENTRY_LANE,
    EXIT_LANE,
    MAX_SPEED,
    SEGMENT_KEYS,
    TRAVEL_LANES,
    SpeedZone,
)


def all_not_null(*fields: str) -> Column:
    """Match rows where all the given fields are non-null."""
    return F.expr(" AND ".join(f"{field} IS NOT NULL" for field in fields))


def fields_equal(left: Column, right: Column, *fields: str) -> Column:
    """Match rows where two structs are equal on all the given fields."""
    return reduce(operator.and_, (left[field] == right[field] for field in fields))


def on_entry_lane() -> Column:
    """Match reports from an entry ramp."""
    return F.col("lane") == ENTRY_LANE


def on_exit_lane() -> Column:
    """Match reports from an exit ramp."""
    return F.col("lane") == EXIT_LANE


def on_travel_lane() -> Column:
    """Match reports from a travel lane, excluding ramps."""
    return F.col("lane").between(TRAVEL_LANES[0], TRAVEL_LANES[-1])


def on_segment(segment: int) -> Column:
    """Match reports from the given segment of any expressway, in either direction."""
    return F.col("seg") == segment


def is_valid_speed() -> Column:
    """Match speeds within the range that a working vehicle tag can report."""
    return F.col("spd").between(0, MAX_SPEED)


def in_traffic_flow() -> Column:
    """Match travel-lane reports with a valid speed and non-null segment keys."""
    return on_travel_lane() & is_valid_speed() & all_not_null(*SEGMENT_KEYS)


def in_zone(zone: SpeedZone) -> Column:
    """Match reports in the zone, on any expressway. A reversed segment range matches nothing."""
    in_range = F.col("seg").between(zone.start_segment, zone.end_segment)
    return in_range & (F.col("dir") == zone.direction)


def speeding_in(zone: SpeedZone) -> Column:
    """Match reports in the zone whose reported speed is strictly above the limit."""
    return in_zone(zone) & (F.col("spd") > zone.speed_limit)
