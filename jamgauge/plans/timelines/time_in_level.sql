WITH spans AS (
    SELECT *, least(next_ts, event_ts + INTERVAL 60 MINUTE) AS until,
        event_ts::DATE + unnest([0, 1]) AS day
    FROM {{level_steps}}
    WHERE next_ts IS NOT NULL
), parts AS (
    SELECT *, epoch_us(least(until, day + INTERVAL 1 DAY))
        - epoch_us(greatest(event_ts, day::TIMESTAMP))
        AS held
    FROM spans
)
SELECT location, day,
    sum(if(congestion_level = 'HIGH', held, 0)) / 1e6 AS high_seconds,
    sum(if(congestion_level = 'MEDIUM', held, 0)) / 1e6 AS medium_seconds,
    sum(if(congestion_level = 'LOW', held, 0)) / 1e6 AS low_seconds
FROM parts
WHERE held > 0
GROUP BY location, day
