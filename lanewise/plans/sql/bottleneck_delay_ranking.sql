-- Segments by the driving time lost against their limit.
WITH delays AS (
    SELECT segment_id, count(spd) AS n_reports,
           (30 * sum(greatest(speed_limit - spd, 0)) // speed_limit)::BIGINT AS delay_s
    FROM road_segments
    LEFT JOIN (
        SELECT * FROM position_reports WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
    ) USING (xway, dir, seg)
    WHERE speed_limit > 0
    GROUP BY segment_id, speed_limit
)
SELECT *, (row_number() OVER w)::INTEGER AS place,
       sum(delay_s) OVER w / nullif(sum(delay_s) OVER (), 0) AS cumulative_share
FROM delays
WINDOW w AS (ORDER BY delay_s DESC, segment_id)
