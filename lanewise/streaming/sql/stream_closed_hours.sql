-- Exit counts of the hours that a report of a later hour has closed.
WITH on_time AS (
    SELECT seq, floor(time_s / 3600)::BIGINT * 3600 AS hour_start
    FROM position_reports
    WHERE lane = 4
    QUALIFY hour_start = max(hour_start) OVER (ORDER BY seq)
)
SELECT hour_start, count(*) AS n_reports, lead(min(seq)) OVER (ORDER BY hour_start) AS closed_by_seq
FROM on_time
GROUP BY hour_start
QUALIFY closed_by_seq IS NOT NULL
