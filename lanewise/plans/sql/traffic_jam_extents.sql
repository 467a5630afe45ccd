-- Sets of congested cells connected in space and time. Every cell takes the lowest id that reaches
-- it.
WITH RECURSIVE cells AS (
    SELECT xway, dir, seg, floor(time_s / 300)::BIGINT AS slot, count(*) AS n, sum(spd) AS total
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
      AND COLUMNS(['xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
    HAVING avg(spd) < 40
),
nodes AS (
    SELECT *, row_number() OVER (ORDER BY xway, dir, slot, seg) AS id FROM cells
),
edges AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM (SELECT *, slot + unnest([-1, 0, 1]) AS near_slot FROM nodes) a
    JOIN nodes b ON (b.xway, b.dir, b.slot) = (a.xway, a.dir, a.near_slot)
    WHERE abs(a.seg::BIGINT - b.seg) <= 1
),
labels (id, jam) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT b, min(labels.jam)
    FROM labels JOIN edges ON a = labels.id JOIN recurring.labels known ON known.id = b
    WHERE labels.jam < known.jam
    GROUP BY b
)
SELECT xway, dir, min(slot) * 300 AS start_s, arg_min(seg, id) AS first_seg,
       max(slot) * 300 + 300 AS end_s, min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS n_cells, sum(n)::BIGINT AS n_reports
FROM nodes JOIN labels USING (id)
GROUP BY xway, dir, jam
