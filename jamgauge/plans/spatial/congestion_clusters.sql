WITH RECURSIVE jammed AS (
    SELECT * FROM {{map_layer}} WHERE level = 'HIGH'
), links AS MATERIALIZED (
    SELECT here, there FROM {{neighbours}} WHERE there IN (SELECT location FROM jammed)
), reachable (location, member) AS (
    SELECT location, location FROM jammed
    UNION
    SELECT location, there FROM reachable JOIN links ON here = member
)
SELECT reachable.location, min(member) AS cluster, count(*) AS cluster_size,
    sum(vehicles)::BIGINT AS cluster_vehicles
FROM reachable JOIN jammed ON jammed.location = member
GROUP BY reachable.location
