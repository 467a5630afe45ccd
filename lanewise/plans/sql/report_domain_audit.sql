-- Null and impossible values per hour and field.
WITH checks AS (
    SELECT time_s, 'vid' AS field, vid AS value, vid >= 0 AS ok FROM position_reports
    UNION ALL
    SELECT time_s, 'spd', spd, spd BETWEEN 0 AND 100 FROM position_reports
    UNION ALL
    SELECT time_s, 'xway', xway, xway IN (SELECT xway FROM road_segments) FROM position_reports
    UNION ALL
    SELECT time_s, 'lane', lane, lane BETWEEN 0 AND 4 FROM position_reports
    UNION ALL
    SELECT time_s, 'dir', dir, dir IN (0, 1) FROM position_reports
    UNION ALL
    SELECT time_s, 'seg', seg, seg BETWEEN 0 AND 99 FROM position_reports
    UNION ALL
    SELECT time_s, 'pos', pos, pos BETWEEN 0 AND 527999 AND (seg IS NULL OR seg = floor(pos / 5280))
    FROM position_reports
)
SELECT floor(time_s / 3600)::BIGINT * 3600 AS hour_start, field, count(*) AS n_reports,
       count(*) - count(value) AS n_null, count(value) FILTER (NOT ok) AS n_invalid
FROM checks
GROUP BY ALL
