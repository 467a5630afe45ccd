-- Reports from the city centre.
SELECT * FROM position_reports WHERE seg = 50
