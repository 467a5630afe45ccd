-- Vehicles over a zone's limit in two or more hours.
SELECT vid, count(DISTINCT time_s) AS n_offences, count(DISTINCT floor(time_s / 3600)) AS n_hours,
       count(DISTINCT zone_id) AS n_zones, max(spd) AS top_speed, min(time_s) AS first_time,
       max(time_s) AS last_time
FROM position_reports
JOIN speed_zones ON seg BETWEEN start_segment AND end_segment AND spd > speed_limit
WHERE dir = 0 AND vid IS NOT NULL
GROUP BY vid
HAVING n_hours >= 2
