-- Each report's time as a timestamp.
SELECT seq, time_s, make_timestamp(time_s::BIGINT * 1000000) AS event_time FROM position_reports
