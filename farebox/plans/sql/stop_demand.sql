-- Boarding, alighting and total passengers per stop with a traffic tier.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
s AS (SELECT stop, CAST(sum(b) AS BIGINT) AS boarding, CAST(sum(a) AS BIGINT) AS alighting
      FROM (SELECT from_stop AS stop, coalesce(passenger_count, 0) AS b, 0 AS a FROM t
            UNION ALL SELECT to_stop, 0, coalesce(passenger_count, 0) FROM t) e
      WHERE stop IS NOT NULL GROUP BY stop)
SELECT stop, boarding, alighting, boarding + alighting AS total_demand,
       CASE WHEN boarding + alighting > 1000 THEN 'High Traffic' WHEN boarding + alighting > 500 THEN 'Medium Traffic' ELSE 'Low Traffic' END AS traffic
FROM s WHERE boarding + alighting >= 0
