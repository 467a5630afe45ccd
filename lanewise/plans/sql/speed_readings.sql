-- The fields that speed averages need.
SELECT time_s, vid, xway, spd, seg FROM position_reports
