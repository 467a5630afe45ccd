"""Domain definitions for the feed: report fields, lane and direction codes, units and zones."""

from dataclasses import dataclass

# Position report fields, in the order they appear in a feed line.
REPORT_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

# Key columns for a carriageway (one direction of an expressway) and a one-mile segment of it.
CARRIAGEWAY_KEYS = ("xway", "dir")
SEGMENT_KEYS = ("xway", "dir", "seg")

# Lane and direction codes.
ENTRY_LANE = 0
TRAVEL_LANES = (1, 2, 3)
EXIT_LANE = 4
EASTBOUND = 0
WESTBOUND = 1

MAX_SPEED = 100
N_SEGMENTS = 100
SEGMENT_FEET = 5280
REPORT_INTERVAL_S = 30

# Mean speed (mph) below which traffic is considered congested.
CONGESTION_SPEED_THRESHOLD = 40

# Fallback travel time for a segment with no reports.
DEFAULT_SECONDS_PER_MILE = 60

# An exit more than this many seconds after an entry is treated as part of a different journey.
MAX_JOURNEY_S = 7200


@dataclass(frozen=True)
class SpeedZone:
    """An inclusive range of road segments with a speed limit."""

    speed_limit: int
    start_segment: int
    end_segment: int
    direction: int = EASTBOUND


# Parameters for the standard reports.
CITY_CENTRE_SEGMENT = 50
GENERAL_SPEED_LIMIT = 80
CITY_APPROACH = SpeedZone(
    speed_limit=GENERAL_SPEED_LIMIT, start_segment=20, end_segment=45
)
