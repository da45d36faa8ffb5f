-- Per-corridor passenger total, mean and sample deviation, revenue and mean fare.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets)
SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
       avg(passenger_count) AS avg_passengers, stddev_samp(passenger_count) AS std_passengers,
       coalesce(sum(fare), 0.0) AS total_revenue, avg(fare) AS avg_fare
FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop
