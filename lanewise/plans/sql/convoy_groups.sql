-- Vehicles connected by shared entries. Every vehicle takes the lowest id that reaches it.
WITH RECURSIVE entries AS (
    SELECT *, count(*) OVER (PARTITION BY vid) AS n
    FROM (
        SELECT DISTINCT vid, xway, dir, seg, floor(time_s / 60) AS entry_minute
        FROM position_reports
        WHERE lane = 0 AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
    )
),
links AS MATERIALIZED (
    SELECT a.vid, b.vid AS partner
    FROM entries a JOIN entries b USING (xway, dir, seg, entry_minute)
    WHERE a.vid <> b.vid
    GROUP BY a.vid, b.vid, a.n, b.n
    HAVING count(*) >= 2 AND 5 * count(*) >= greatest(a.n, b.n)
),
reached (vid, origin) AS (
    SELECT vid, vid FROM links
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vid) WHERE origin < partner
)
SELECT vid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM (SELECT vid, min(origin) AS group_id FROM reached GROUP BY vid)
JOIN (SELECT vid, count(*) AS n_links FROM links GROUP BY vid) USING (vid)
