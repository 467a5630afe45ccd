-- Lines with a faulty field among the first seven, and the first such fault.
WITH fields AS (
    SELECT *, string_split(line, ',')[i + 1] AS field
    FROM (SELECT *, unnest(range(7))::INTEGER AS i FROM report_lines)
),
faults AS (
    SELECT *, CASE WHEN field IS NULL THEN 'missing'
                   WHEN field = '' THEN 'empty'
                   WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN 'not_integer'
                   WHEN TRY_CAST(field AS INTEGER) IS NULL THEN 'overflow' END AS fault
    FROM fields
)
SELECT seq, file_name, line, min(i) AS bad_field, arg_min(fault, i) AS reason
FROM faults
WHERE fault IS NOT NULL
GROUP BY seq, file_name, line
