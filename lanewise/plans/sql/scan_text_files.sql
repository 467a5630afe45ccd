-- Lines numbered within their file and over all files.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no,
       row_number() OVER (ORDER BY file_name, seq) AS read_no,
       regexp_replace(line, '[\r\n\x{FEFF}]', '', 'g') AS line
FROM report_lines
