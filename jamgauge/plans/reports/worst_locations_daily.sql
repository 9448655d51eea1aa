SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY high_share DESC, n_readings DESC, location)::INT
        AS rank,
    * EXCLUDE (day)
FROM (
    SELECT event_ts::DATE AS day, location, count(*) AS n_readings,
        count(*) FILTER (congestion_level = 'HIGH') AS n_high, n_high / n_readings AS high_share
    FROM {{graded_readings}}
    GROUP BY day, location
    HAVING n_readings >= 10 AND n_high > 0
)
QUALIFY rank <= 10
