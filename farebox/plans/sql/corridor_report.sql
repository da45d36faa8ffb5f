-- The 50 busiest corridors with their statistics.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
c AS (SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
             avg(passenger_count) AS avg_passengers, stddev_samp(passenger_count) AS std_passengers,
             coalesce(sum(fare), 0.0) AS total_revenue, avg(fare) AS avg_fare
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC, from_stop, to_stop) AS BIGINT) AS rank, * FROM c)
SELECT rank, from_stop, to_stop, total_passengers, avg_passengers, std_passengers, total_revenue, avg_fare
FROM r WHERE rank <= 50
