SELECT * FROM {{distances}} WHERE distance_m <= 1100
