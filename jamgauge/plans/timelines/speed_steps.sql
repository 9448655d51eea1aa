-- One measured reading per place and time, with the one before it.
SELECT *,
    lag(event_ts) OVER in_time AS previous_ts,
    lag(current_speed) OVER in_time AS previous_speed
FROM (
    SELECT reading_id, location, event_ts, current_speed FROM {{measured_readings}}
    QUALIFY row_number() OVER (PARTITION BY location, event_ts ORDER BY reading_id DESC) = 1
)
WINDOW in_time AS (PARTITION BY location ORDER BY event_ts)
