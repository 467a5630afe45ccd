-- Gaps of over ten minutes between an expressway's reports.
SELECT xway, lag(time_s) OVER (PARTITION BY xway ORDER BY time_s) AS last_time,
       time_s AS next_time, time_s::BIGINT - last_time AS silence_s
FROM (SELECT DISTINCT xway, time_s FROM position_reports WHERE xway IS NOT NULL)
QUALIFY silence_s > 600
