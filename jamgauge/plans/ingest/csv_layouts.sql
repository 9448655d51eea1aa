-- Every file with its status and the names of its columns.
WITH facts AS (
    SELECT file_name, arg_min(fields, line_no) AS first, max(len(fields)) AS widest,
        bool_or(open_quote) AS open_quote
    FROM {{csv_lines}}
    GROUP BY file_name
)
SELECT file_name, len(first)::INT AS n_fields, list_contains(first, 'location') AS has_header,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN first IS NULL THEN 'empty'
        WHEN open_quote OR widest > n_fields OR (NOT has_header AND n_fields > 8) THEN 'unreadable'
        ELSE 'read'
    END AS status,
    CASE WHEN has_header THEN first ELSE [
        'location', 'vehicles', 'congestion_level', 'current_speed',
        'freeflow_speed', 'ratio', 'confidence', 'timestamp'
    ] END AS names
FROM csv_files LEFT JOIN facts USING (file_name)
