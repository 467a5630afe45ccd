-- Hourly passings of each milepost, with their harmonic mean speed and lower median headway.
WITH kept AS (
    SELECT vid, time_s::BIGINT AS t, xway, dir, pos::BIGINT AS pos
    FROM position_reports
    WHERE dir IN (0, 1) AND pos BETWEEN 0 AND 527999 AND vid IS NOT NULL AND xway IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY seq) = 1
),
steps AS (
    SELECT xway, dir, pos, lag(t) OVER w AS t0, lag(pos) OVER w AS pos0,
           t - t0 AS seconds, (pos - pos0) * (1 - 2 * dir) AS feet
    FROM kept
    WINDOW w AS (PARTITION BY vid ORDER BY t)
    QUALIFY [xway, dir] = lag([xway, dir]) OVER w AND seconds <= 300
        AND feet BETWEEN 1 AND 220 * seconds
),
passings AS (
    SELECT xway, dir, m::INT AS milepost, 15 * feet / (22 * seconds) AS mph,
           t0 + abs(5280 * m - pos0) * seconds // feet AS passed
    FROM steps
    JOIN range(100) posts(m) ON least(pos, pos0) < 5280 * m AND 5280 * m <= greatest(pos, pos0)
),
headways AS (
    SELECT *,
           passed - lag(passed) OVER (PARTITION BY xway, dir, milepost ORDER BY passed) AS headway
    FROM passings
)
SELECT xway, dir, milepost, floor(passed / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS n_passings, 1 / avg(1 / mph) AS mean_speed,
       quantile_disc(headway, 0.5) AS median_headway_s
FROM headways
GROUP BY ALL
