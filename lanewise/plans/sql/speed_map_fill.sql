-- The hourly speed map after ten sweeps of averaging neighbours into unobserved cells.
WITH RECURSIVE reports AS (
    SELECT segment_id, floor(time_s / 3600)::BIGINT * 3600 AS hour_start, spd
    FROM position_reports JOIN road_segments USING (xway, dir, seg)
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
),
cells AS MATERIALIZED (
    SELECT segment_id, xway, dir, seg::BIGINT AS seg, hour_start, avg(spd) AS observed,
           row_number() OVER () AS id
    FROM (SELECT *, unnest((SELECT list(DISTINCT hour_start) FROM reports)) AS hour_start
          FROM road_segments)
    LEFT JOIN reports USING (segment_id, hour_start)
    GROUP BY segment_id, xway, dir, seg, hour_start
),
neighbours AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour
    FROM (SELECT *, unnest([-1, 1, 0, 0]) AS segs, unnest([0, 0, -3600, 3600]) AS secs FROM cells) a
    JOIN cells b ON b.xway = a.xway AND b.dir = a.dir AND b.seg = a.seg + segs
        AND b.hour_start = a.hour_start + secs
    WHERE a.observed IS NULL
),
inputs AS MATERIALIZED (
    SELECT * FROM neighbours UNION ALL SELECT id, id FROM cells ANTI JOIN neighbours USING (id)
),
sweeps (id, speed, n) AS (
    SELECT id, coalesce(observed, (SELECT avg(spd) FROM reports)), 0 FROM cells
    UNION ALL
    SELECT inputs.id, avg(speed), n + 1
    FROM sweeps JOIN inputs ON neighbour = sweeps.id
    WHERE n < 10
    GROUP BY inputs.id, n
)
SELECT segment_id, hour_start, observed IS NOT NULL AS is_observed, speed
FROM cells JOIN sweeps USING (id)
WHERE n = 10
