-- Revenue from tickets against the cost of the completed trips of each corridor.
WITH run AS (
  SELECT r.from_stop, r.to_stop, count(*) AS trips_run, coalesce(sum(r.distance_km), 0) AS distance_km,
         count(*) - count(r.distance_km) AS trips_without_distance, sum(coalesce(b.capacity, 50)) AS seats_offered
  FROM (SELECT DISTINCT * FROM trips WHERE status = 'completed') t
  JOIN routes r USING (route_code) LEFT JOIN buses b ON b.bus_number = t.bus_number
  WHERE r.from_stop IS NOT NULL AND r.to_stop IS NOT NULL GROUP BY ALL),
sold AS (
  SELECT from_stop, to_stop, sum(passenger_count) AS passenger_count, sum(fare) FILTER (NOT isnan(fare)) AS revenue
  FROM tickets WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY ALL),
corridor AS (
  SELECT from_stop, to_stop, coalesce(trips_run, 0) AS trips_run, coalesce(distance_km, 0) AS distance_km,
         coalesce(trips_without_distance, 0) AS trips_without_distance,
         coalesce(distance_km, 0) * 8 + coalesce(trips_run, 0) * 500 AS operating_cost,
         coalesce(passenger_count, 0) AS passenger_count, coalesce(revenue, 0) AS revenue,
         coalesce(seats_offered, 0) AS seats_offered
  FROM run FULL JOIN sold USING (from_stop, to_stop))
SELECT from_stop, to_stop, CAST(trips_run AS BIGINT) AS trips_run, CAST(distance_km AS DOUBLE) AS distance_km,
       CAST(trips_without_distance AS BIGINT) AS trips_without_distance,
       CAST(operating_cost AS DOUBLE) AS operating_cost, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(revenue AS DOUBLE) AS revenue, CAST(revenue - operating_cost AS DOUBLE) AS profit,
       CAST(seats_offered AS BIGINT) AS seats_offered,
       CAST(passenger_count AS DOUBLE) / nullif(seats_offered, 0) * 100 AS load_factor_pct
FROM corridor
