-- The busiest four consecutive quarters of exits per carriageway and day.
WITH quarters AS (
    SELECT xway, dir, floor(time_s / 86400)::BIGINT * 86400 AS day_start,
           floor(time_s / 900)::BIGINT * 900 AS quarter_start, count(*) AS n
    FROM position_reports
    WHERE lane = 4 AND xway IS NOT NULL AND dir IS NOT NULL
    GROUP BY ALL
),
periods AS (
    SELECT *, day_start + unnest(range(93)) * 900 AS peak_start
    FROM (SELECT xway, dir, day_start, sum(n)::BIGINT AS day_reports FROM quarters GROUP BY ALL)
)
SELECT xway, dir, day_start, peak_start, sum(n)::BIGINT AS peak_reports, day_reports,
       sum(n) / (4 * max(n)) AS peak_factor
FROM periods JOIN quarters USING (xway, dir, day_start)
WHERE quarter_start >= peak_start AND quarter_start < peak_start + 3600
GROUP BY xway, dir, day_start, peak_start, day_reports
QUALIFY row_number() OVER (PARTITION BY xway, dir, day_start ORDER BY sum(n) DESC, peak_start) = 1
