-- Number of corridors and mean passengers per corridor.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
c AS (SELECT from_stop, to_stop, coalesce(sum(passenger_count), 0) AS pax FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop)
SELECT CAST(count(*) AS BIGINT) AS total_corridors, avg(pax) AS avg_corridor_demand FROM c
