-- Passengers and fares per corridor and hour, with the hour's share of the corridor.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets
           WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND time IS NOT NULL),
h AS (SELECT from_stop, to_stop, CAST(hour(time) AS BIGINT) AS hour, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count,
             coalesce(sum(fare), 0.0) AS fare FROM t GROUP BY ALL)
SELECT from_stop, to_stop, hour, passenger_count, fare,
       round_even((CASE WHEN sum(passenger_count) OVER (PARTITION BY from_stop, to_stop) = 0 THEN NULL
                        ELSE CAST(passenger_count AS DOUBLE) / CAST(sum(passenger_count) OVER (PARTITION BY from_stop, to_stop) AS DOUBLE) END) * 100.0 * 100, 0) / 100 AS share_pct
FROM h
