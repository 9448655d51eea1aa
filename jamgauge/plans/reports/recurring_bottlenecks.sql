WITH days AS (
    SELECT location, hour(event_ts)::INT AS hour_of_day, event_ts::DATE AS day,
        2 * count(*) FILTER (congestion_level = 'HIGH') >= count(*) AS jammed
    FROM {{graded_readings}}
    WHERE isodow(event_ts) <= 5
    GROUP BY location, hour_of_day, day
)
SELECT location, hour_of_day, count(*) AS days_observed, count(*) FILTER (jammed) AS days_jammed,
    length(list_max(string_split(string_agg(if(jammed, 'x', ' '), '' ORDER BY day), ' ')))
        AS longest_streak,
    max(day) FILTER (jammed) AS last_jammed
FROM days
GROUP BY location, hour_of_day
HAVING days_jammed >= 3 AND 2 * days_jammed > days_observed
