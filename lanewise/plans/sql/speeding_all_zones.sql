-- Speeding per configured zone and window of the zone's own length.
SELECT zone_id, floor(time_s / window_s)::BIGINT * window_s AS window_start,
       arg_min(time_s, seq) AS first_time, arg_min(xway, seq) AS xway, count(*) AS n_reports,
       '[' || string_agg(vid::VARCHAR, '-' ORDER BY seq) || ']' AS vids
FROM position_reports
JOIN speed_zones ON seg BETWEEN start_segment AND end_segment AND spd > speed_limit
WHERE window_s > 0 AND dir = 0 AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
