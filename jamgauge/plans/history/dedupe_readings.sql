SELECT *,
    count(*) OVER copies AS n_copies,
    count(DISTINCT (vehicles, congestion_level, current_speed, freeflow_speed, ratio, confidence))
        OVER copies > 1 AS conflicting
FROM readings
WINDOW copies AS (
    PARTITION BY location, event_ts,
        CASE WHEN coalesce(location, '') = '' OR event_ts IS NULL THEN reading_id END
)
QUALIFY reading_id = max(reading_id) OVER copies
