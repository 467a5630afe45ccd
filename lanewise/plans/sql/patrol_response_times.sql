-- The quickest depot of each segment, by improving routes until none gets better.
WITH RECURSIVE observed AS (
    SELECT xway, dir, seg, ((3600 * count(*) + sum(spd) - 1) // sum(spd))::BIGINT AS cost
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 1 AND 100
    GROUP BY ALL
),
edges AS MATERIALIZED (
    SELECT from_segment_id, to_segment_id, coalesce(cost, 60) AS cost
    FROM road_segments LEFT JOIN observed USING (xway, dir, seg)
    JOIN road_links ON from_segment_id = segment_id
    WHERE to_segment_id IN (SELECT segment_id FROM road_segments)
),
routes (segment_id, route) USING KEY (segment_id) AS (
    SELECT segment_id, [0, segment_id] FROM road_segments WHERE has_depot
    UNION ALL
    SELECT to_segment_id, min([routes.route[1] + cost, routes.route[2]]) AS onward
    FROM routes
    JOIN edges ON from_segment_id = routes.segment_id
    LEFT JOIN recurring.routes known ON known.segment_id = to_segment_id
    GROUP BY to_segment_id, known.route
    HAVING known.route IS NULL OR onward < known.route
)
SELECT segment_id, route[1] AS response_s, route[2] AS depot_segment_id
FROM road_segments LEFT JOIN routes USING (segment_id)
