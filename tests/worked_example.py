"""Fourteen synthetic feed lines with hand-computed results for the standard reports."""

from lanewise.domain import SpeedZone

LINES = [
    "5,7,90,1,4,0,10,52900",  # first to arrive with this timestamp
    "5,3,85,0,4,0,12,63400",  # different expressway; last segment of the zone
    "20,4,80,0,1,0,11,58100",  # at the limit, so not speeding
    "35,7,91,1,4,0,10,56800",  # second speeding report for vehicle 7; average speed 90.5
    "40,5,90,2,2,1,10,55000",  # westbound; ties with vehicle 7
    "50,6,99,0,1,0,13,68700",  # just past the zone
    "59,8,81,0,2,0,11,58200",  # the last second of a minute
    "60,9,95,2,3,0,11,58300",
    "70,1,99,0,1,0,9,47600",  # just before the zone
    "3599,2,40,0,4,1,10,53000",  # the last second of an hour
    "3600,7,60,2,4,1,10,57000",
    "3630,7,65,3,1,1,10,54300",  # same vehicle on a different expressway
    "3700,4,70,0,1,0,10,53100",
    "10900,3,0,1,4,0,10,52800",  # after an hour with no reports
]
REPORTS = [(seq, *map(int, line.split(","))) for seq, line in enumerate(LINES)]

ZONE = SpeedZone(speed_limit=80, start_segment=10, end_segment=12)
WINDOW_S = 60
SEGMENT = 10

EXIT_VOLUME = [(5, 1, 4, 4), (3600, 2, 4, 1), (10900, 1, 4, 1)]
SPEEDING = [(5, 1, 4, "[7-3-7-8]"), (60, 2, 1, "[9]")]
AVERAGES = [(7, 1, 90), (5, 2, 90), (2, 0, 40), (7, 2, 62), (4, 0, 70), (3, 1, 0)]
FASTEST = [(7, 1, 90), (4, 0, 70), (3, 1, 0)]


def to_csv_lines(rows):
    return sorted(",".join(map(str, row)) for row in rows)
