-- Vehicles per exit ramp and hour, in arrival order.
SELECT xway, dir, seg, floor(time_s / 3600)::BIGINT * 3600 AS window_start,
       '[' || string_agg(vid::VARCHAR, '-' ORDER BY seq) || ']' AS vids
FROM position_reports
WHERE lane = 4 AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
GROUP BY ALL
