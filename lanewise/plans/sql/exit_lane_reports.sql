-- Reports from exit ramps.
SELECT * FROM position_reports WHERE lane = 4
