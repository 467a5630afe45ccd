-- Traffic on a closed incident's segment and the two upstream, before it and during it.
WITH incidents AS (
    SELECT DISTINCT incident_id, xway, dir, seg::BIGINT AS seg, start_s::BIGINT AS start_s, end_s
    FROM incident_log
    WHERE dir IN (0, 1) AND seg IS NOT NULL AND end_s > start_s
)
SELECT incident_id, count(*) FILTER (time_s < start_s) AS n_before,
       count(*) FILTER (time_s >= start_s) AS n_during,
       avg(spd) FILTER (time_s < start_s) AS speed_before,
       avg(spd) FILTER (time_s >= start_s) AS speed_during,
       count(DISTINCT vid) FILTER (time_s >= start_s) AS n_vehicles
FROM incidents i
LEFT JOIN position_reports r
    ON r.xway = i.xway AND r.dir = i.dir AND spd BETWEEN 0 AND 100
    AND CASE i.dir WHEN 0 THEN i.seg - r.seg ELSE r.seg - i.seg END BETWEEN 0 AND 2
    AND time_s >= start_s - 1800 AND time_s < end_s
GROUP BY incident_id
