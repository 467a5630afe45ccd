-- Reports per expressway and lane.
SELECT xway, lane, count(*) AS n_reports FROM position_reports GROUP BY ALL
