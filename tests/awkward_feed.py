"""Small synthetic test tables with a high density of edge cases.

Trips cross midnight and time 0, with gaps exactly at the jobs' thresholds or one second over.
Vehicles stop at shared locations, reverse, and enter together. The data is skewed: one id has about
a third of the reports. It includes nulls, duplicates, late reports, 32-bit boundary values and
deliberately malformed text.
"""

import random

from lanewise.domain import REPORT_FIELDS, SEGMENT_FEET

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_DEPARTURES = [-400, 3300, 86_100, 86_400 + 3300, 172_500]
_GAPS = [30] * 60 + [0, 1, 59, 60, 61, 90, 91, 120, 121, 300, 301, 600, 601, 7200]
_INVALID_VALUES = [None, None, None, None, -1, 101, 255, INT_MIN, INT_MAX]
_FILE_NAMES = [
    "a",
    "A",
    "b c+d%20.csv",
    "_hidden",
    "north/é=1*.csv",
    "",
    "\U0001f697",
    "～",
]
_MALFORMED_FIELDS = [
    *[
        "",
        " ",
        "+",
        "-",
        "x",
        "5.0",
        "1e3",
        "0x1",
        '"5"',
        " 5",
        "5 ",
        "5\t",
        "5\x7f",
        "+-5",
    ],
    *[
        "5\r",
        "\n5",
        "5\n",
        "\ufeff5",
        "\u0665",
        "5 ",
        "2147483648",
        "-2147483649",
        "9" * 300,
    ],
    *["+4", "-0", "0" * 30 + "50", "-2147483648"],
]


def _generate_trip(rng, vid, departure):
    xway = rng.choice([0, 0, 1])
    direction = rng.choice([0, 0, 1])
    pos = rng.choice([41, 44, 47, 50]) * SEGMENT_FEET
    time = departure + rng.choice([0, 20, 50, 130])
    profile = rng.choice(["fast", "fast", "slow", "slow", "stop", "reverse"])
    n_reports = rng.randint(2, 22)
    for i in range(n_reports):
        stopped = profile == "stop" and i < 10
        speed = (
            0
            if stopped
            else rng.randint(78, 100) if profile == "fast" else rng.randint(1, 50)
        )
        lane = (
            0
            if i == 0
            else 4 if i == n_reports - 1 else 2 if stopped else rng.randint(1, 3)
        )
        values = [time, vid, speed, xway, lane, direction, pos // SEGMENT_FEET, pos]
        yield dict(zip(REPORT_FIELDS, values))
        time += rng.choice(_GAPS)
        pos += (
            speed * 44 * (-1 if direction else 1) * (-1 if profile == "reverse" else 1)
        )


def _generate_reports(rng):
    vids = [0] * 20 + [-7, 2**40, *range(1, 40)]
    rows = [
        row
        for vid in vids
        for departure in rng.sample(_DEPARTURES, 4)
        for row in _generate_trip(rng, vid, departure)
    ]
    for vid in range(100, 106):
        minutes = range(vid - 100, vid - 97)
        rows += [
            rows[0] | {"vid": vid, "time_s": 9000 + 60 * minute} for minute in minutes
        ]
    for row in rows:
        if rng.random() < 0.08:
            row[rng.choice(REPORT_FIELDS[1:])] = rng.choice(_INVALID_VALUES)
    rows += [
        row | rng.choice([{}, {}, {"spd": 33}])
        for row in rng.sample(rows, len(rows) // 10)
    ]
    for time in (INT_MIN, INT_MAX):
        rows += [
            row | {"time_s": time, "lane": lane} for row, lane in zip(rows, [0, 1, 4])
        ]

    rows.sort(
        key=lambda row: row["time_s"] + rng.choice([0] * 20 + [45, 400, 5000, 90_000])
    )
    seq_numbers = sorted(rng.sample(range(-(2**20), 2**25), len(rows) - 1)) + [2**62]
    return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers)]


def _generate_line(rng, row):
    fields = ["" if row[name] is None else str(row[name]) for name in REPORT_FIELDS]
    random_value = rng.random()
    if random_value < 0.12:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    elif random_value < 0.16:
        fields = (fields * 2)[: rng.randrange(12)]
    return ",".join(fields)


def generate_edge_case_tables(seed):
    """Return a mapping of table name to generated rows."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    rng.shuffle(reports)
    segment_keys = [
        (x, d, s)
        for x in (0, 1, 5)
        for d in (0, 1)
        for s in [*range(38, 56), 70]
        if s != 48
    ]
    segment_ids = rng.sample(range(1000), len(segment_keys))
    incidents = [
        (
            incident_id,
            rng.choice([0, 1]),
            rng.choice([0, 0, 1, 2, None]),
            seg,
            start,
            end,
        )
        for incident_id, seg in enumerate([*range(40, 53), None, INT_MIN, INT_MAX] * 2)
        for start in [rng.choice(_DEPARTURES) + 200]
        for end in [
            rng.choice(
                [None, start - 5, start, start + 300, start + 4000, start + 4000]
            )
        ]
    ]
    vehicle_classes = [None, "", "  ", " Car ", "car", "TRUCK", "ÉCO", "unknown"]
    vehicles = [(vid, rng.choice(vehicle_classes)) for vid in [-7, 500, *range(30)]]
    return {
        "position_reports": reports,
        "report_lines": [
            (row["seq"], rng.choice(_FILE_NAMES), _generate_line(rng, row))
            for row in reports
        ],
        "vehicles": vehicles + vehicles[:9],
        "incident_log": incidents + incidents[:9],
        "speed_zones": [
            (1, 300, 80, 40, 50),
            (2, 300, 80, 40, 50),
            (3, 77, 90, INT_MIN, INT_MAX),
            (-4, INT_MAX, -1, 101, 300),
            (5, 0, 80, 44, 46),
            (6, None, 80, 47, 47),
            (7, 60, None, 40, 50),
            (8, 60, 80, 50, 40),
            (9, 60, 80, None, 50),
        ],
        "road_segments": [
            (
                segment_id,
                *segment_key,
                rng.choice([None, 0, -5, 55, 55, 70, 70]),
                rng.choice([None, "unknown", "L'Île", "North"]),
                rng.random() < 0.05,
            )
            for segment_id, segment_key in zip(segment_ids, segment_keys)
        ],
        "road_links": [
            *(link for link in zip(segment_ids, segment_ids[1:]) if rng.random() < 0.9),
            *(rng.choices([*segment_ids, *[5000] * 20], k=2) for _ in range(40)),
        ],
    }
