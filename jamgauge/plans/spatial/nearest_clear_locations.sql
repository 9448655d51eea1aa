WITH places AS {{map_layer}}, nearest AS (
    SELECT here AS location, there AS clear_location, current_speed AS clear_speed, distance_m,
        row_number() OVER (PARTITION BY here ORDER BY distance_m, there)::INT AS rank
    FROM {{distances}} JOIN places ON places.location = there
    WHERE level = 'LOW'
    QUALIFY rank <= 3
)
SELECT location, coalesce(rank, 0) AS rank, clear_location, clear_speed, distance_m
FROM places LEFT JOIN nearest USING (location)
WHERE level = 'HIGH'
