-- Daily tolls for entering segments that were congested in the five minutes before.
WITH kept AS (
    SELECT *
    FROM position_reports
    WHERE spd BETWEEN 0 AND 100 AND COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
priced AS (
    SELECT *, greatest(40 - sum(spd) OVER recent // count(*) OVER recent, 0) AS toll
    FROM kept
    WINDOW recent AS (
        PARTITION BY xway, dir, seg ORDER BY floor(time_s / 60)
        RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY [xway, dir, seg]
        IS DISTINCT FROM lag([xway, dir, seg]) OVER (PARTITION BY vid ORDER BY time_s)
),
bills AS (
    SELECT vid, floor(time_s / 86400)::BIGINT * 86400 AS day_start, count(*) AS n_crossings,
           count(*) FILTER (toll > 0) AS n_tolled, sum(toll)::BIGINT AS toll_cents
    FROM priced
    GROUP BY ALL
)
SELECT *, (sum(toll_cents) OVER (PARTITION BY vid ORDER BY day_start))::BIGINT AS balance_cents
FROM bills
