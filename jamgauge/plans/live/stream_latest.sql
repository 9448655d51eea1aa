SELECT location, arg_max(COLUMNS(* EXCLUDE (message_id, location, timestamp, age_order)), age_order)
FROM (
    SELECT *, row_number() OVER (ORDER BY event_ts NULLS FIRST, message_id) AS age_order
    FROM {{displayable_messages}}
)
GROUP BY location
