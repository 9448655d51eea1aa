SELECT here AS location_a, there AS location_b, distance_m FROM {{neighbours}} WHERE here < there
