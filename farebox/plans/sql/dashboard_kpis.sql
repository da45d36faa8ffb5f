-- One-row dashboard of volume, network totals and revenue-model profit counts.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
m AS (SELECT avg(fare) AS m FROM t),
r AS (SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count,
             coalesce(sum(fare), 0.0) AS total_revenue FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
d AS (SELECT r.*, (CASE WHEN m.m = 0 THEN NULL ELSE r.total_revenue / m.m END) * 15 AS estimated_distance FROM r, m),
c AS (SELECT d.*, estimated_distance * 8 + 500 AS estimated_cost FROM d),
p AS (SELECT c.*, total_revenue - estimated_cost AS profit FROM c),
q AS (SELECT p.*, round_even((CASE WHEN total_revenue = 0 THEN NULL ELSE profit / total_revenue END) * 100 * 100, 0) / 100 AS profit_margin FROM p),
routes AS (SELECT from_stop, to_stop, from_stop || ' → ' || to_stop AS route_name, passenger_count, total_revenue,
                  estimated_distance, estimated_cost, profit, profit_margin,
                  CASE WHEN profit < 0 THEN (CASE WHEN abs(profit_margin) > 50 THEN 'Discontinue' WHEN abs(profit_margin) > 25 THEN 'Optimize' ELSE 'Monitor' END) END AS loss_action
           FROM q)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM t) AS total_rows,
       (SELECT CAST(coalesce(sum(passenger_count), 0) AS BIGINT) FROM t) AS total_passengers,
       (SELECT coalesce(sum(fare), 0.0) FROM t) AS total_revenue,
       (SELECT avg(fare) FROM t) AS avg_fare,
       CAST(count(*) AS BIGINT) AS unique_corridors,
       coalesce(sum(profit), 0.0) AS net_profit,
       CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS profitable_count,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_making_count
FROM routes
