-- Hours whose exit count changes once late reports are included.
WITH exits AS (
    SELECT floor(time_s / 3600)::BIGINT * 3600 AS hour_start,
           hour_start < max(hour_start) OVER (ORDER BY seq) AS late
    FROM position_reports
    WHERE lane = 4
)
SELECT hour_start, count(*) FILTER (NOT late) AS published_reports, count(*) AS restated_reports,
       CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS change_kind
FROM exits
GROUP BY hour_start
HAVING bool_or(late)
