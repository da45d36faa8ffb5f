-- Per-passenger cost model per corridor with network totals.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
r AS (SELECT from_stop, to_stop, coalesce(sum(fare), 0.0) AS fare, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
c AS (SELECT r.*, CAST(passenger_count AS DOUBLE) * 15 AS cost FROM r),
p AS (SELECT c.*, fare - cost AS profit FROM c)
SELECT from_stop, to_stop, fare, passenger_count, cost, profit,
       round_even((CASE WHEN fare = 0 THEN NULL ELSE profit / fare END) * 100 * 100, 0) / 100 AS margin,
       sum(fare) OVER () AS network_revenue, sum(cost) OVER () AS network_cost, sum(profit) OVER () AS network_profit
FROM p
