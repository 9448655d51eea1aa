WITH both_sources AS (
    SELECT * EXCLUDE (age_order) FROM {{displayable_readings}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (timestamp) FROM {{displayable_messages}}
), ordered AS (
    SELECT * EXCLUDE (reading_id, message_id),
        row_number() OVER (ORDER BY event_ts NULLS FIRST, message_id NULLS FIRST, reading_id)
            AS age_order
    FROM both_sources
)
SELECT location, arg_max(COLUMNS(* EXCLUDE (location, age_order)), age_order)
FROM ordered
GROUP BY location
