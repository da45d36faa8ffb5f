-- Bookable routes with distance from mean fare and slab fare.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
r AS (SELECT from_stop, to_stop, avg(fare) AS mean_fare, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
d AS (SELECT r.*, mean_fare / 2.5 AS distance_km FROM r)
SELECT from_stop, to_stop, mean_fare, passenger_count, distance_km,
       CASE WHEN distance_km IS NULL THEN NULL WHEN distance_km <= 5 THEN 15.0 WHEN distance_km <= 10 THEN 25.0
            WHEN distance_km <= 20 THEN 40.0 WHEN distance_km <= 30 THEN 55.0 ELSE 55 + 2 * (distance_km - 30) END AS base_fare
FROM d
