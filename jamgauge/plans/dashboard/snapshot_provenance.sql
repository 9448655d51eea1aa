WITH presence AS (
    SELECT location, reading_id, event_ts, age_order,
        max(event_ts) OVER (PARTITION BY location) AS newest_ts,
        COLUMNS(* EXCLUDE (location, reading_id, event_ts, age_order)) IS NOT NULL
    FROM {{displayable_readings}}
)
SELECT location, measure, reading_id, event_ts,
    (epoch_us(newest_ts) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM presence UNPIVOT (
    present FOR measure
    IN (vehicles, congestion_level, current_speed, freeflow_speed, ratio, confidence)
)
WHERE present
QUALIFY row_number() OVER (PARTITION BY location, measure ORDER BY age_order DESC) = 1
