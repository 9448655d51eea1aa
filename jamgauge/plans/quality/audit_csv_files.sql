SELECT file_name, status,
    CASE WHEN status = 'read' THEN has_header END AS has_header,
    CASE WHEN status = 'read' THEN n_fields END AS n_fields,
    CASE WHEN status = 'read' THEN count(record_no) END AS n_records,
    CASE WHEN status = 'read' THEN count(vehicles) END AS n_kept
FROM {{csv_layouts}} AS layouts
LEFT JOIN {{csv_records}} USING (file_name)
GROUP BY file_name, status, layouts.has_header, layouts.n_fields
