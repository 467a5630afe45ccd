-- Reports above the limit on the city approach.
SELECT * FROM position_reports WHERE dir = 0 AND seg BETWEEN 20 AND 45 AND spd > 80
