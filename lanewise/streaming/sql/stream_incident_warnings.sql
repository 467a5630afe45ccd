-- Each vehicle's first report from up to four segments before an active incident.
SELECT incident_id, vid, seq, time_s, abs(i.seg - r.seg) AS segments_ahead
FROM position_reports r JOIN incident_log i USING (xway, dir)
WHERE vid IS NOT NULL AND time_s >= start_s AND (end_s IS NULL OR time_s < end_s)
  AND (i.seg::BIGINT - r.seg) * CASE dir WHEN 0 THEN 1 WHEN 1 THEN -1 END BETWEEN 0 AND 4
QUALIFY row_number() OVER (PARTITION BY incident_id, vid ORDER BY seq) = 1
