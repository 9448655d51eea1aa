SELECT reading_id, location, event_ts,
    count(*) FILTER (isfinite(current_speed)) OVER past_hour AS n_window,
    avg(current_speed) FILTER (isfinite(current_speed)) OVER past_hour AS avg_speed
FROM readings
WHERE location <> '' AND event_ts IS NOT NULL
WINDOW past_hour AS (
    PARTITION BY location ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
