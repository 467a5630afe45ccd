"""Geometry of a carriageway."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import EASTBOUND, WESTBOUND

FEET_PER_SECOND_AT_ONE_MPH = 22 / 15


def direction_sign(direction: Column | None = None) -> Column:
    """Return +1 for eastbound (increasing segments), -1 for westbound, and null otherwise."""
    direction = F.col("dir") if direction is None else direction
    return F.when(direction == EASTBOUND, 1).when(direction == WESTBOUND, -1)
