WITH entries AS (
    SELECT * FROM incidents
    WHERE kind IN ('accident', 'closure') AND location <> '' AND start_ts < end_ts
), levels AS (
    SELECT location, event_ts, arg_max(congestion_level = 'HIGH', reading_id) AS high
    FROM {{graded_readings}}
    GROUP BY location, event_ts
), counted AS (
    SELECT incident_id, location, kind, start_ts,
        count(*) FILTER (event_ts >= start_ts AND event_ts < end_ts) AS n_readings,
        count(*) FILTER (event_ts >= start_ts AND event_ts < end_ts AND high) AS n_high,
        min(event_ts) FILTER (event_ts >= start_ts AND event_ts < end_ts AND high) AS first_high,
        arg_max(high, event_ts)
            FILTER (event_ts < start_ts AND event_ts >= start_ts - INTERVAL 60 MINUTE) AS was_high
    FROM entries LEFT JOIN levels USING (location)
    GROUP BY incident_id, location, kind, start_ts
)
SELECT incident_id, location, kind, n_readings, n_high,
    (epoch_us(first_high) - epoch_us(start_ts)) / 1e6 AS lag_seconds,
    CASE
        WHEN n_readings = 0 THEN 'unobserved'
        WHEN n_high = 0 THEN 'missed'
        WHEN was_high THEN 'already_high'
        ELSE 'flagged'
    END AS outcome
FROM counted
