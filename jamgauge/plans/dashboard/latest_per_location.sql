SELECT location, arg_max(COLUMNS(* EXCLUDE (reading_id, location, age_order)), age_order)
FROM {{displayable_readings}}
GROUP BY location
