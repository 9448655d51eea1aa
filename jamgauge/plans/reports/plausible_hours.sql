-- Each place's means per clock hour, from the readings whose speeds a road can have.
SELECT location, date_trunc('hour', event_ts) AS hour_start, count(*) AS polls,
    avg(current_speed) AS speed, max(freeflow_speed) AS freeflow, avg(raw_ratio) AS ratio,
    avg(load) AS present, avg(load * (1 - raw_ratio)) AS delayed
FROM (
    SELECT *, least(1, current_speed / freeflow_speed) AS raw_ratio,
        trunc(50 + (1 - raw_ratio) * 450) AS load
    FROM {{measured_readings}}
    WHERE current_speed BETWEEN 0 AND 200 AND freeflow_speed > 0 AND freeflow_speed <= 200
)
GROUP BY ALL
