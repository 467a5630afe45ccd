-- Each entry with the vehicle's next exit from that carriageway within two hours.
WITH ramps AS (
    SELECT * FROM position_reports WHERE COLUMNS(['vid', 'xway', 'dir', 'seg']) IS NOT NULL
)
SELECT e.seq AS entry_seq, e.vid, e.time_s AS entry_time, e.seg AS entry_seg,
       x.time_s AS exit_time, x.seg AS exit_seg
FROM ramps e
LEFT JOIN ramps x
    ON x.lane = 4 AND x.vid = e.vid AND x.xway = e.xway AND x.dir = e.dir
    AND x.time_s::BIGINT - e.time_s BETWEEN 1 AND 7200
WHERE e.lane = 0
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY x.time_s, x.seq) = 1
