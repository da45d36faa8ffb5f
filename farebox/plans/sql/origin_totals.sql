-- Passenger and fare sums per origin, ranked busiest first.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
o AS (SELECT from_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count, coalesce(sum(fare), 0.0) AS fare
      FROM t WHERE from_stop IS NOT NULL GROUP BY from_stop)
SELECT CAST(row_number() OVER (ORDER BY passenger_count DESC, from_stop) AS BIGINT) AS rank, from_stop, passenger_count, fare FROM o
