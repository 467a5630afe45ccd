-- Each vehicle's summed speeds and their truncated mean.
SELECT vid, sum(spd)::BIGINT AS speed_sum, (sum(spd) // count(*))::BIGINT AS avg_speed
FROM position_reports
WHERE vid IS NOT NULL AND spd IS NOT NULL
GROUP BY vid
