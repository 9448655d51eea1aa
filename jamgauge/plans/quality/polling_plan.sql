WITH hours AS {{plausible_hours}}, places AS (
    SELECT now.location, avg(now.polls) AS polls_per_hour,
        sqrt(avg(pow(now.ratio - before.ratio, 2))) AS volatility
    FROM hours AS now LEFT JOIN hours AS before
        ON before.location = now.location AND before.hour_start = now.hour_start - INTERVAL 1 HOUR
    GROUP BY now.location
), planned AS (
    SELECT *,
        CASE WHEN volatility IS NULL OR sum(volatility) OVER () = 0 THEN polls_per_hour
            ELSE 1 + sum(polls_per_hour - 1) FILTER (volatility IS NOT NULL) OVER ()
                * volatility / sum(volatility) OVER ()
        END AS planned_per_hour
    FROM places
)
SELECT *, 3600 / planned_per_hour AS planned_interval_seconds FROM planned
