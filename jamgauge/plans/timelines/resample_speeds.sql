WITH steps AS {{speed_steps}}, grid AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_ts) - INTERVAL 10 MINUTE * unnest(range(7))
        AS grid_ts
    FROM steps
)
SELECT location, grid_ts, current_speed AS speed, false AS interpolated
FROM grid
WHERE grid_ts = event_ts
UNION ALL
SELECT location, grid_ts,
    previous_speed + (current_speed - previous_speed)
        * (epoch_us(grid_ts) - epoch_us(previous_ts))
            / (epoch_us(event_ts) - epoch_us(previous_ts)),
    true
FROM grid
WHERE previous_ts < grid_ts AND grid_ts < event_ts AND event_ts <= previous_ts + INTERVAL 60 MINUTE
