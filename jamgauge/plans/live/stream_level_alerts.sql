WITH accepted AS (
    SELECT * FROM {{arrived_readings}}
    WHERE event_ts <= arrived_at
    QUALIFY event_ts > coalesce(max(event_ts) OVER (
        PARTITION BY location ORDER BY arrived_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT message_id, location, event_ts,
    lag(congestion_level) OVER (PARTITION BY location ORDER BY event_ts) AS previous_level,
    congestion_level AS level
FROM accepted
QUALIFY coalesce(level <> previous_level, level = 'HIGH')
