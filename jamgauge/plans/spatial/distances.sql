-- The great-circle distance of every ordered pair of different places within 5 km.
SELECT a.location AS here, b.location AS there,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_m
FROM locations AS a JOIN locations AS b ON a.location <> b.location
WHERE distance_m <= 5000
