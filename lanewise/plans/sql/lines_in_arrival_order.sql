-- Lines numbered by arrival.
SELECT row_number() OVER (ORDER BY seq) AS read_no,
       regexp_replace(line, '[\r\n\x{FEFF}]', chr(65533), 'g') AS line
FROM report_lines
