-- Network totals over every row and the number of corridors.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets)
SELECT CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
       coalesce(sum(fare), 0.0) AS total_revenue,
       avg(fare) AS avg_fare,
       CAST((SELECT count(*) FROM (SELECT DISTINCT from_stop, to_stop FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL)) AS BIGINT) AS unique_corridors
FROM t
