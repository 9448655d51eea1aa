WITH memberships AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - INTERVAL 15 MINUTE * unnest(range(4))
        AS peak_start
    FROM readings
    WHERE location <> '' AND event_ts IS NOT NULL AND vehicles > 0
)
SELECT location, peak_start::DATE AS day, if(hour(peak_start) < 12, 'am', 'pm') AS period,
    peak_start, count(*) AS n_readings, sum(vehicles)::DOUBLE / count(*) AS avg_vehicles
FROM memberships
WHERE hour(peak_start) % 12 < 11 OR minute(peak_start) = 0
GROUP BY location, peak_start
HAVING n_readings >= 2
QUALIFY row_number() OVER (
    PARTITION BY location, day, period ORDER BY avg_vehicles DESC, peak_start
) = 1
