-- The fourth report in a row that a vehicle sends from one spot.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE COLUMNS(['vid', 'xway', 'dir', 'lane', 'pos']) IS NOT NULL
    QUALIFY (time_s <= max(time_s) OVER (
        PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
),
marked AS (
    SELECT *, time_s::BIGINT - lag(time_s) OVER w <= 90
              AND [xway, dir, lane, pos] = lag([xway, dir, lane, pos]) OVER w AS continues
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER w AS run
    FROM marked
    WINDOW w AS (PARTITION BY vid ORDER BY time_s)
)
SELECT seq AS alert_seq, vid, xway, dir, lane, pos, min(time_s) OVER w AS since_time,
       time_s AS alert_time
FROM numbered
WINDOW w AS (PARTITION BY vid, run ORDER BY time_s)
QUALIFY row_number() OVER w = 4
