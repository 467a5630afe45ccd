-- Totals by day, expressway and direction, with subtotals.
SELECT CASE grouping(day_start, xway, dir)
           WHEN 0 THEN 'direction' WHEN 1 THEN 'expressway' WHEN 3 THEN 'day' ELSE 'all'
       END AS grain,
       day_start, xway, dir, count(*) AS n_reports, count(*) FILTER (lane = 4) AS n_exit_reports,
       count(DISTINCT vid) AS n_vehicles, (sum(spd) // count(spd))::BIGINT AS avg_speed
FROM (SELECT *, floor(time_s / 86400)::BIGINT * 86400 AS day_start FROM position_reports)
WHERE xway IS NOT NULL AND dir IS NOT NULL
GROUP BY ROLLUP (day_start, xway, dir)
HAVING count(*) > 0
