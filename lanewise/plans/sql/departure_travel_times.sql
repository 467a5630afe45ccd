-- The time to cross segments 40 to 59, one after another, for each departure.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT xway, dir, seg, floor(time_s / 900)::BIGINT AS slot,
           ((3600 * count(*) + sum(spd) - 1) // sum(spd))::BIGINT AS cost
    FROM position_reports
    WHERE xway IS NOT NULL AND dir IN (0, 1) AND lane BETWEEN 1 AND 3 AND spd BETWEEN 1 AND 100
      AND seg BETWEEN 40 AND 59
    GROUP BY ALL
),
drives (xway, dir, depart_s, travel_s, n_observed, n_crossed) AS (
    SELECT DISTINCT xway, dir, slot * 900, 0::BIGINT, 0, 0 FROM cells
    UNION ALL
    SELECT d.xway, d.dir, depart_s, travel_s + coalesce(cost, 60),
           n_observed + (cost IS NOT NULL)::INTEGER, n_crossed + 1
    FROM drives d
    LEFT JOIN cells c
        ON c.xway = d.xway AND c.dir = d.dir AND slot = floor((depart_s + travel_s) / 900)
        AND seg = if(d.dir = 0, 40 + n_crossed, 59 - n_crossed)
    WHERE n_crossed < 20
)
SELECT xway, dir, depart_s, travel_s, n_observed FROM drives WHERE n_crossed = 20
