WITH hours AS {{plausible_hours}}, full_speeds AS (
    SELECT location, max(freeflow) AS full_freeflow
    FROM (SELECT location, freeflow FROM hours GROUP BY ALL HAVING count(*) >= 3)
    GROUP BY location
), judged AS (
    SELECT *, freeflow < 0.9::DOUBLE * full_freeflow AS works, hour(hour_start) AS hour_of_day
    FROM hours JOIN full_speeds USING (location)
), normal AS (
    SELECT location, hour_of_day, avg(speed) AS normal_speed
    FROM judged WHERE NOT works GROUP BY ALL
), spells AS (
    SELECT *,
        row_number() OVER (PARTITION BY location ORDER BY hour_start)
            - row_number() OVER (PARTITION BY location, works ORDER BY hour_start) AS spell
    FROM judged
)
SELECT location, min(hour_start) AS start_ts, max(hour_start) + INTERVAL 1 HOUR AS end_ts,
    count(*) AS hours_observed, full_freeflow, avg(freeflow) AS works_freeflow,
    avg(speed) AS avg_speed, avg(speed - normal_speed) AS speed_change
FROM spells LEFT JOIN normal USING (location, hour_of_day)
WHERE works
GROUP BY location, spell, full_freeflow
HAVING count(*) >= 2
