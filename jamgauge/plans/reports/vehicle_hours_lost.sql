SELECT location, hour_start::DATE AS day, count(*) AS hours_observed, sum(present) AS vehicle_hours,
    sum(delayed) AS lost_hours, sum(delayed) / sum(present) AS lost_share
FROM {{plausible_hours}}
GROUP BY ALL
