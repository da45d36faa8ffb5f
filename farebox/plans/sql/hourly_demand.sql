-- Passenger and fare sums per hour of day over all dates.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets)
SELECT CAST(hour(time) AS BIGINT) AS hour, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count,
       coalesce(sum(fare), 0.0) AS fare
FROM t WHERE time IS NOT NULL GROUP BY 1
