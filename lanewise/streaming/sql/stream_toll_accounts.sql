-- Each vehicle's toll account: quoted on entering a segment from the reports that had arrived by
-- then, waived near accidents, charged on leaving.
WITH reports AS (
    SELECT *, floor(time_s / 60)::BIGINT AS m,
           CASE WHEN lane IS DISTINCT FROM 4 THEN [xway, dir, seg] END AS place,
           (time_s <= max(time_s) OVER (
               PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) IS TRUE AS is_ignored
    FROM position_reports
    WHERE spd BETWEEN 0 AND 100 AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
),
moves AS (
    SELECT *
    FROM reports
    WHERE NOT is_ignored
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY vid ORDER BY time_s)
),
evidence AS (SELECT *, m + unnest(range(1, 6)) AS priced_m FROM reports),
tolls AS (
    SELECT q.seq, greatest(40 - sum(e.spd) // count(*), 0) AS toll
    FROM moves q
    JOIN evidence e ON e.xway = q.xway AND e.dir = q.dir AND e.seg = q.seg AND e.priced_m = q.m
    WHERE e.seq < q.seq
    GROUP BY q.seq
),
stopped AS (
    SELECT q.seq, e.seg, e.lane, e.pos, e.vid
    FROM moves q
    JOIN evidence e ON e.xway = q.xway AND e.dir = q.dir AND e.priced_m = q.m
    WHERE e.seq < q.seq AND e.spd = 0 AND e.lane BETWEEN 1 AND 3 AND e.pos IS NOT NULL
      AND (e.seg::BIGINT - q.seg) * CASE q.dir WHEN 0 THEN 1 WHEN 1 THEN -1 END BETWEEN 0 AND 4
    GROUP BY ALL
    HAVING count(DISTINCT e.time_s) >= 4
),
near_accident AS (SELECT seq FROM stopped GROUP BY seq, seg, lane, pos HAVING count(*) >= 2),
quotes AS (
    SELECT vid, place, coalesce(toll, 0) AS toll,
           time_s < max(time_s) OVER (PARTITION BY vid) AS has_left,
           seq IN (FROM near_accident) AS waived
    FROM moves LEFT JOIN tolls USING (seq)
)
SELECT vid, count(*) AS n_quotes,
       count(*) FILTER (has_left AND NOT waived AND toll > 0) AS n_charges,
       sum(if(waived, toll, 0))::BIGINT AS waived_cents,
       sum(if(NOT has_left AND NOT waived, toll, 0))::BIGINT AS pending_cents,
       sum(if(has_left AND NOT waived, toll, 0))::BIGINT AS balance_cents,
       (SELECT count(*) FROM reports r WHERE r.vid = quotes.vid AND is_ignored) AS n_ignored
FROM quotes
WHERE place IS NOT NULL
GROUP BY vid
