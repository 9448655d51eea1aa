-- One graded reading per place and time, with the ones before and after it.
SELECT *,
    lag(event_ts) OVER in_time AS previous_ts,
    lag(congestion_level) OVER in_time AS previous_level,
    lead(event_ts) OVER in_time AS next_ts
FROM (
    SELECT * FROM {{graded_readings}}
    QUALIFY row_number() OVER (PARTITION BY location, event_ts ORDER BY reading_id DESC) = 1
)
WINDOW in_time AS (PARTITION BY location ORDER BY event_ts)
