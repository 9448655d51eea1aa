WITH usable AS (
    SELECT * FROM {{timed_csv_readings}} WHERE location IS NOT NULL
), ticks AS (
    SELECT last_tick - INTERVAL 10 SECOND * unnest(range(30)) AS tick
    FROM (
        SELECT time_bucket(INTERVAL 10 SECOND, max(event_ts) + INTERVAL 9999999 MICROSECOND)
            AS last_tick
        FROM usable
    )
), snapshots AS (
    SELECT tick, arg_max(vehicles, age_order) AS vehicles, arg_max(current_speed, age_order)
        AS speed
    FROM ticks JOIN usable ON coalesce(event_ts, '-infinity') <= tick
    GROUP BY tick, location
)
SELECT tick,
    printf('%.1f', avg(vehicles))::DOUBLE AS avg_vehicles,
    printf('%.1f', avg(speed))::DOUBLE AS avg_speed_kmh
FROM snapshots
GROUP BY tick
