SELECT zoom,
    floor((lon + 180) / 360 * pow(2, zoom))::BIGINT AS tile_x,
    floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom))::BIGINT AS tile_y,
    count(*) AS n_locations,
    count(*) FILTER (level = 'HIGH') AS n_high,
    count(*) FILTER (level = 'MEDIUM') AS n_medium,
    count(*) FILTER (level = 'LOW') AS n_low,
    avg(current_speed) AS avg_speed,
    avg(lat) AS centre_lat,
    avg(lon) AS centre_lon
FROM (SELECT *, unnest(range(5, 15))::INT AS zoom FROM {{map_layer}} WHERE lat BETWEEN -85 AND 85)
GROUP BY zoom, tile_x, tile_y
