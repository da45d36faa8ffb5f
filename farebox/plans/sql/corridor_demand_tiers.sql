-- Corridor passenger totals with a demand tier.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
c AS (SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop)
SELECT from_stop, to_stop, passenger_count,
       CASE WHEN passenger_count > 1000 THEN 'High Demand' WHEN passenger_count > 500 THEN 'Medium' ELSE 'Low' END AS demand_tier
FROM c
