-- Every data record of the readable files, typed.
WITH missing AS (
    SELECT list(token) AS tokens FROM {{missing_tokens}} AS spellings (token)
), records AS (
    SELECT file_name, line_no - has_header::INT AS record_no, names,
        list_transform(fields, lambda f: CASE WHEN NOT list_contains(tokens, f) THEN f END) AS cells
    FROM (SELECT *, (SELECT tokens FROM missing) AS tokens FROM {{csv_lines}})
    JOIN {{csv_layouts}} USING (file_name)
    WHERE status = 'read' AND record_no > 0
)
SELECT file_name, record_no,
    cells[list_position(names, 'location')] AS location,
    try_cast(cells[list_position(names, 'vehicles')] AS DOUBLE) AS vehicles,
    cells[list_position(names, 'congestion_level')] AS congestion_level,
    try_cast(cells[list_position(names, 'current_speed')] AS DOUBLE) AS current_speed,
    try_cast(cells[list_position(names, 'freeflow_speed')] AS DOUBLE) AS freeflow_speed,
    try_cast(cells[list_position(names, 'ratio')] AS DOUBLE) AS ratio,
    try_cast(cells[list_position(names, 'confidence')] AS DOUBLE) AS confidence,
    cells[list_position(names, 'timestamp')] AS timestamp
FROM records
