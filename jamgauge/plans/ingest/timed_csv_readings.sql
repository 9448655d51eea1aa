-- The loaded CSV readings with their event time and their place in the order, oldest first.
SELECT *, row_number() OVER (ORDER BY event_ts NULLS FIRST, file_name, record_no) AS age_order
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(timestamp AS TIMESTAMP) END AS event_ts
    FROM {{load_csv_folder}}
)
