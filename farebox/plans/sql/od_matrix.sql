-- Passenger and fare sums per directed corridor, and fare per passenger.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
c AS (SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count,
             coalesce(sum(fare), 0.0) AS fare
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop)
SELECT from_stop, to_stop, passenger_count, fare,
       CASE WHEN passenger_count = 0 THEN NULL ELSE fare / passenger_count END AS avg_fare
FROM c
