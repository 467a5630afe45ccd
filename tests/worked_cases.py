"""Small synthetic inputs covering each query's boundary conditions, with hand-computed results.

By default, a report is from vehicle 1 at 60 mph on lane 1 of eastbound segment 10 of
expressway 0. Reports are listed in arrival order.
"""

from datetime import UTC, datetime

from lanewise.domain import REPORT_FIELDS
from tests.support import add_sequence_numbers, report


def make_case(reports, expected, **tables):
    return {"position_reports": add_sequence_numbers(reports), **tables}, expected


def at(*times, **fields):
    return [report(time_s, **fields) for time_s in times]


def make_segments(*segs, speed_limit=70, depots=()):
    """Build road segment rows with sequential IDs starting at 1."""
    return [
        (n, 0, 0, seg, speed_limit, "North", n in depots)
        for n, seg in enumerate(segs, 1)
    ]


VOLUMES = {
    "hourly_traffic_summary": make_case(
        [
            report(10, lane=4),
            report(20, seg=20, spd=81),
            report(21, seg=45, spd=80),
            report(50, vid=2, seg=50, spd=70),
            report(5, vid=2, seg=50, spd=71),
            report(40, vid=3, seg=50, spd=70),
            report(3600, vid=None, seg=50),
        ],
        [(0, 6, 1, 1, 2, 3, 70), (3600, 1, 0, 0, 0, None, None)],
    ),
    "exit_volume_by_expressway": make_case(
        [
            *at(3599, 7, 10800, lane=4),
            report(3600, lane=4, vid=None),
            report(5, lane=4, xway=None),
        ],
        [(0, 0, 3599, 2, 1, 2), (0, 3600, 3600, 1, 0, -1), (0, 10800, 10800, 1, 1, 1)],
    ),
    "busiest_exits": make_case(
        [report(0, lane=4, seg=seg) for seg in [*range(11), 10]],
        [
            (0, 1, 0, 0, 10, 2, 1, 2 / 12),
            *((0, seg + 2, 0, 0, seg, 1, 1, 1 / 12) for seg in range(9)),
        ],
    ),
    "traffic_rollup": make_case(
        [
            report(0, spd=61),
            report(1, dir=1, lane=4),
            report(86400, spd=None),
            report(2, dir=None),
        ],
        [
            ("direction", 0, 0, 0, 1, 0, 1, 61),
            ("direction", 0, 0, 1, 1, 1, 1, 60),
            ("direction", 86400, 0, 0, 1, 0, 1, None),
            ("expressway", 0, 0, None, 2, 1, 1, 60),
            ("expressway", 86400, 0, None, 1, 0, 1, None),
            ("day", 0, None, None, 2, 1, 1, 60),
            ("day", 86400, None, None, 1, 0, 1, None),
            ("all", None, None, None, 3, 1, 1, 60),
        ],
    ),
    "lane_usage": make_case(
        [
            *(report(0, lane=n) for n in (0, 1, 4, 9, None)),
            report(0, spd=61),
            report(0, lane=2, spd=101),
        ],
        [(0, 0, 0, 1, 2, 1, 0, 1, 2, 60, None, None)],
    ),
    "peak_exit_hour": make_case(
        at(4500, 4501, 5400, 86399, 86400, lane=4),
        [(0, 0, 0, 2700, 3, 4, 3 / 8), (0, 0, 86400, 86400, 1, 1, 1 / 4)],
    ),
    "vehicle_class_counts": make_case(
        [
            report(0, spd=81),
            report(0, vid=2, spd=80),
            report(0, vid=3),
            report(0, vid=4),
        ],
        [
            (0, 0, "car", 2, 2, 1),
            (0, 0, "unknown", 1, 1, 0),
            (0, 0, "unregistered", 1, 1, 0),
        ],
        vehicles=[(1, " Car "), (1, " Car "), (2, "car"), (3, "")],
    ),
    "milepost_flows": make_case(
        [
            *(report(t, pos=pos) for t, pos in [(0, 3960), (30, 6600)]),
            *(report(t, vid=2, pos=pos) for t, pos in [(0, 4600), (30, 5920)]),
            *(
                report(t, vid=3, pos=pos)
                for t, pos in [(3570, 2640), (3600, 5280), (3630, 7920)]
            ),
            *(report(t, vid=4, dir=1, pos=pos) for t, pos in [(0, 5280), (30, 2640)]),
            *(
                report(t, vid=5, pos=pos)
                for t, pos in [(0, 0), (30, 6601), (331, 11000)]
            ),
        ],
        [
            (0, 0, 1, 0, 2, 40, 0),
            (0, 0, 1, 3600, 1, 60, 3585),
            (0, 1, 1, 0, 1, 60, None),
        ],
    ),
}

SPEEDING = {
    "speeding_by_expressway": make_case(
        [
            *(
                report(t, vid=vid, spd=81, seg=20)
                for t, vid in [(299, 7), (0, 3), (5, 7), (300, 7)]
            ),
            report(9, vid=4, spd=81, seg=45, xway=1),
            report(1, spd=80, seg=20),
        ],
        [
            (0, 0, 299, 3, 2, "[7-3-7]"),
            (0, 300, 300, 1, 1, "[7]"),
            (1, 0, 9, 1, 1, "[4]"),
        ],
    ),
    "speeding_all_zones": make_case(
        [
            report(65, spd=81, seg=11, xway=2),
            report(61, vid=2, spd=71),
            report(5, spd=70),
        ],
        [(1, 60, 65, 2, 2, "[1-2]"), (2, 0, 65, 2, 1, "[1]")],
        speed_zones=[
            (1, 60, 70, 10, 11),
            (2, 100, 80, 11, 11),
            (3, 0, 0, 0, 99),
            (4, 60, 0, 11, 10),
        ],
    ),
    "repeat_speeders": make_case(
        [
            *at(3599, 3599, spd=81, seg=11),
            report(3600, spd=71),
            report(7200, spd=70),
            *at(0, 30, vid=2, spd=90),
        ],
        [(1, 2, 2, 2, 81, 3599, 3600)],
        speed_zones=[(1, None, 70, 10, 11), (2, 60, 80, 11, 11)],
    ),
    "posted_limit_compliance": make_case(
        [
            *(
                report(t, spd=spd)
                for t, spd in [(0, 60), (86400, 61), (1, 64), (2, 101)]
            ),
            report(3, seg=11),
            report(3600, seg=12),
        ],
        [("unknown", 0, 3, 2, 1, 2.5), ("North", 1, 1, 0, 0, None)],
        road_segments=[
            (1, 0, 0, 10, 60, None, False),
            (2, 0, 0, 11, None, "North", False),
            (3, 0, 0, 12, 70, "North", False),
        ],
    ),
    "section_speed_control": make_case(
        [
            report(
                3590 + duration_s * is_end, vid=vid, seg=20, pos=distance_ft * is_end
            )
            for vid, (duration_s, distance_ft) in enumerate(
                [(120, 14081), (120, 14080), (121, 20000), (30, 5279), (30, 5280)]
            )
            for is_end in (1, 0)
        ],
        [(0, 3590, 3710, 0, 14081, 80 + 1 / 176), (4, 3590, 3620, 0, 5280, 120)],
    ),
    "vehicle_avg_speed_all_segments": make_case(
        [
            report(50, xway=2, spd=61),
            report(10),
            report(20, seg=11, spd=255),
            report(3600, spd=None),
        ],
        [(10, 0, 1, 50, 2, 2, 60), (11, 0, 1, 20, 0, 1, 255)],
    ),
    "fastest_vehicles_per_segment": make_case(
        [
            report(t, vid=vid, spd=spd, dir=vid % 2)
            for t, vid, spd in [
                (9, 1, 70),
                (1, 1, 71),
                (5, 3, 70),
                (5, 2, 70),
                (7, 4, 71),
            ]
        ],
        [(0, 10, 0, 1, 4, 71), (0, 10, 0, 2, 2, 70), (0, 10, 0, 3, 3, 70)],
    ),
}

SEGMENTS = {
    "segment_traffic_stats": make_case(
        [
            report(0, spd=10),
            report(0, spd=10, lane=2),
            report(30, spd=20),
            report(299, vid=2),
            report(300),
        ],
        [(0, 0, 10, 0, 3, 2, 10, 60, 37.5), (0, 0, 10, 300, 1, 1, 60, 60, 60)],
    ),
    "segment_speed_percentiles": make_case(
        [*(report(0, spd=spd) for spd in [*range(1, 21), 101]), report(0, lane=0)],
        [(0, 0, 10, 20, 3, 10, 17)],
    ),
    "bottleneck_delay_ranking": make_case(
        [*at(0, 0, seg=11), report(0, seg=11, spd=90), report(0, seg=12, spd=65)],
        [(2, 3, 8, 1, 0.8), (3, 1, 2, 2, 1), (1, 0, 0, 3, 1)],
        road_segments=[*make_segments(10, 11, 12), (4, 0, 0, 13, 0, None, False)],
    ),
    "speed_density_fit": make_case(
        [
            *(report(300 * n, spd=70 - 2 * n) for n in range(1, 6) for _ in range(n)),
            *at(0, 300, 600, 900, 1200, seg=11),
        ],
        [(0, 0, 10, 5, 70, -2)],
    ),
    "congestion_episodes": make_case(
        [
            report(86100 + t, spd=spd)
            for t, spd in [(0, 39), (1, 40), (300, 20), (600, 40), (900, 5), (1500, 5)]
        ],
        [(0, 0, 10, 86100, 86700, 3, 33, 20)],
    ),
    "traffic_jam_extents": make_case(
        [
            *(
                report(t, seg=s, spd=5)
                for t, s in [(0, 11), (300, 10), (600, 11), (600, 12), (0, 13)]
            ),
            report(0, seg=12, spd=40),
            report(0, seg=11, spd=5, dir=1),
        ],
        [
            (0, 0, 0, 11, 900, 10, 12, 4, 4),
            (0, 0, 0, 13, 300, 13, 13, 1, 1),
            (0, 1, 0, 11, 300, 11, 11, 1, 1),
        ],
    ),
    "unusual_slowdowns": make_case(
        [
            *(
                report(0, seg=seg, spd=spd)
                for seg, spd in [(10, 29), (10, 30), (11, 30), (11, 30)]
            ),
            *at(86400, 86400),
            *at(86400, 86400, seg=11),
            report(3600, spd=100),
        ],
        [(0, 0, 10, 0, 2, 29.5, 2, 60)],
    ),
    "incident_speed_impact": make_case(
        [
            *at(199, 2100),
            report(200, spd=70),
            report(2000, spd=10),
            report(2099, spd=21, seg=12),
            report(2050, seg=9),
            report(2050, dir=1),
        ],
        [(1, 1, 2, 70, 15.5, 1), (2, 0, 0, None, None, 0)],
        incident_log=[
            *[(1, 0, 0, 12, 2000, 2100)] * 2,
            (2, 0, 1, 12, 2000, 2100),
            (3, 0, 0, 12, 2000, 2000),
        ],
    ),
    "patrol_response_times": make_case(
        [report(0, seg=12, spd=70)],
        [(1, 0, 1), (2, 0, 2), (3, 60, 1), (4, 112, 1), (5, None, None)],
        road_segments=make_segments(10, 11, 12, 13, 14, depots=(1, 2)),
        road_links=[(2, 3), (1, 3), (3, 4), (4, 3), (5, 1), (4, 9), (9, 5)],
    ),
    # Segments 2 and 3 start 32 mph above their only observed neighbour; the gap halves every two iterations.
    "speed_map_fill": make_case(
        [report(0, spd=20), report(0, seg=20, spd=84)],
        [
            (1, 0, True, 20),
            (2, 0, False, 21),
            (3, 0, False, 21),
            (4, 0, True, 84),
            (5, 0, False, 52),
        ],
        road_segments=make_segments(10, 11, 12, 20, 30),
    ),
}

FEED_QUALITY = {
    "late_data_audit": make_case(
        [*at(10, 10, 9, 3600), report(3599, vid=None), *at(3700, 3600)],
        [
            (3, 1, 9, 10, 1, False),
            (5, None, 3599, 3600, 1, True),
            (7, 1, 3600, 3700, 100, False),
        ],
    ),
    "lateness_allowance_losses": make_case(
        at(0, 330, 59),
        [
            (
                window_s,
                allowance_s,
                int(allowance_s <= max_lossy_allowance_s),
                n_windows,
                int(allowance_s <= max_lossy_allowance_s),
            )
            for window_s, max_lossy_allowance_s, n_windows in [
                (60, 120, 2),
                (300, 30, 2),
                (3600, -1, 1),
            ]
            for allowance_s in (0, 30, 120, 900, 3600, 21600)
        ],
    ),
    "report_domain_audit": make_case(
        [
            report(0, vid=0, spd=100, lane=4, seg=99, pos=527999),
            report(1, vid=-1, spd=101, xway=7, lane=5, dir=2, seg=100, pos=528000),
            report(2, **dict.fromkeys(REPORT_FIELDS[1:])),
            report(3, pos=52799),
        ],
        [(0, field, 4, 1, 2 if field == "pos" else 1) for field in REPORT_FIELDS[1:]],
        road_segments=make_segments(10),
    ),
    "feed_silences": make_case(
        [*at(0, 1200, 600, 1801), report(1500, xway=1), report(1600, xway=None)],
        [(0, 1200, 1801, 601)],
    ),
    "impossible_jumps": make_case(
        [
            *(
                report(t, pos=p)
                for t, p in [(0, 0), (10, 2200), (10, 2200), (10, 2201), (20, 4402)]
            ),
            report(21, xway=1),
        ],
        [(1, 4, 2, 10, 2201)],
    ),
}

JOURNEYS = {
    "vehicle_trips": make_case(
        [
            report(86600, lane=4, xway=1, seg=12, spd=61),
            report(86300, lane=0),
            report(86600, spd=0),
            report(86901, lane=4),
        ],
        [
            (1, 86300, 86600, 0, 10, 1, 12, 2, 60, True),
            (1, 86901, 86901, 0, 10, 0, 10, 1, 60, False),
        ],
    ),
    "origin_destination_matrix": make_case(
        [
            *(report(t, lane=0, seg=seg) for t, seg in [(0, 9), (100, 10)]),
            report(200),
            *(report(t, lane=4, seg=seg) for t, seg in [(7300, 20), (7300, 21)]),
            *(report(0, vid=vid, lane=0) for vid in (2, 3, 4)),
            *(
                report(t, vid=vid, lane=4, seg=20)
                for vid, t in [(2, 7201), (3, 1), (4, 0)]
            ),
        ],
        [(0, 0, 10, 20, 2, 2, 1, 3600.5)],
    ),
    "departure_travel_times": make_case(
        [
            report(0, seg=40, spd=4),
            report(0, seg=41, spd=1),
            report(900, seg=41, spd=70),
        ],
        [(0, 0, 0, 900 + 52 + 18 * 60, 2), (0, 0, 900, 52 + 19 * 60, 1)],
    ),
    "weaving_and_braking_spots": make_case(
        [
            report(0),
            report(60, lane=2, spd=35, seg=11),
            report(60, spd=0),
            report(90, lane=2, spd=11, seg=11),
            report(151, lane=3),
            report(160, lane=4),
        ],
        [(0, 0, 11, 2, 1, 1)],
    ),
    "wrong_way_runs": make_case(
        [
            *(
                report(3540 + 60 * n, pos=pos)
                for n, pos in enumerate([400, 300, 200, 150, 150, 100])
            ),
            *(report(t, vid=2, dir=1, pos=t) for t in (0, 30, 91, 120)),
        ],
        [(1, 3540, 3720, 0, 0, 3, 250)],
    ),
    "accident_detection": make_case(
        [
            *at(0, 90, 180, 270, vid=5, spd=0),
            *at(270, 300, 330, 360, vid=2, spd=0),
            *at(271, 272, 273, 274, vid=3, spd=0),
            *at(0, 30, 60, 60, 151, vid=4, spd=0),
        ],
        [(0, 0, 1, 53000, 2, 5, 270, 270), (0, 0, 1, 53000, 2, 3, 271, 274)],
    ),
    "congestion_toll_bills": make_case(
        [
            report(86040, vid=2, spd=30),
            report(86041, vid=2, spd=31),
            report(86399),
            report(86400, vid=3),
            report(86399, vid=4, seg=11, spd=39),
            *at(86400, 86430, seg=11),
        ],
        [
            (1, 0, 1, 1, 10, 10),
            (1, 86400, 1, 1, 1, 11),
            (2, 0, 1, 0, 0, 0),
            (3, 86400, 1, 0, 0, 0),
            (4, 0, 1, 0, 0, 0),
        ],
    ),
}

_FEED = [
    report(3599, vid=7, spd=91, lane=4, seg=50),
    report(5, vid=3, spd=91, lane=4, seg=50),
    report(6, vid=7, spd=90, lane=4, seg=50),
    report(3600, vid=None, spd=81, seg=45),
    report(3601, spd=80, seg=20, xway=1),
]
_ROWS = [
    (row["seq"], *(row[field] for field in REPORT_FIELDS))
    for row in add_sequence_numbers(_FEED)
]
_EXTRACTS = {
    "speed_readings": [
        (time_s, vid, xway, spd, seg)
        for _, time_s, vid, spd, xway, _, _, seg, _ in _ROWS
    ],
    "exit_lane_reports": _ROWS[:3],
    "reports_over_limit": _ROWS[3:4],
    "city_centre_reports": _ROWS[:3],
    "event_times": [
        (seq, time_s, datetime.fromtimestamp(time_s, UTC)) for seq, time_s, *_ in _ROWS
    ],
    "reports_per_lane": [(0, 4, 3), (0, 1, 1), (1, 1, 1)],
    "first_sightings": [(7, 3599, 0, 0, 50), (3, 5, 0, 0, 50), (1, 3601, 1, 0, 20)],
    "exiting_vehicles": [(0, 0, 50, 0, "[7-3-7]")],
    "overall_vehicle_speeds": [(7, 181, 90), (3, 91, 91), (1, 80, 80)],
    "top_speed_per_hour": [(0, 1, 7, 0, 91), (3600, 4, None, 0, 81)],
    "reports_per_five_minutes": [(0, 2), (3300, 1), (3600, 2)],
    "reports_per_vehicle_hour": [(0, 7, 2), (0, 3, 1), (3600, 1, 1)],
    "expressway_exits_csv": [(0, 3599, 0, 4, 3)],
    "expressway_speeds_csv": [
        ("average", 0, 0, 7, 90),
        ("average", 0, 0, 3, 91),
        ("fastest", 0, 0, 3, 91),
    ],
}
EXTRACTS = {
    name: make_case(_FEED, expected) for name, expected in _EXTRACTS.items()
} | {
    "lines_in_arrival_order": make_case(
        [],
        [(1, "x"), (2, ""), (3, "x")],
        report_lines=[(90, "a", "x"), (-4, "b", "x"), (7, "a", "")],
    )
}

CASES = VOLUMES | SPEEDING | SEGMENTS | FEED_QUALITY | JOURNEYS | EXTRACTS
