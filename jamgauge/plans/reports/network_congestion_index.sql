SELECT *,
    avg(extra_percent) OVER (
        PARTITION BY isodow(hour_start) >= 6, hour(hour_start)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS usual_percent
FROM (
    SELECT hour_start, count(*) AS n_locations, 100 / nullif(avg(ratio), 0) - 100 AS extra_percent
    FROM {{plausible_hours}}
    GROUP BY hour_start
)
