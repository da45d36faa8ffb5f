-- Summary of the recommendation run.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
e0 AS (SELECT from_stop, to_stop, from_stop || ' → ' || to_stop AS route_name,
             CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
             avg(passenger_count) AS avg_passengers, stddev_samp(passenger_count) AS std_passengers,
             coalesce(sum(fare), 0.0) AS total_revenue, avg(fare) AS avg_fare
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
e1 AS (SELECT e0.*, CASE WHEN total_passengers = 0 THEN NULL ELSE total_revenue / total_passengers END AS revenue_per_passenger,
              avg_fare / 2.5 AS estimated_distance FROM e0),
e2 AS (SELECT e1.*, estimated_distance * 8 + 500 AS estimated_cost FROM e1),
e3 AS (SELECT e2.*, total_revenue - estimated_cost AS profit FROM e2),
econ AS (SELECT e3.*, (CASE WHEN total_revenue = 0 THEN NULL ELSE profit / total_revenue END) * 100 AS profit_margin FROM e3),
a AS (SELECT avg(revenue_per_passenger) AS a FROM econ),
fk AS (SELECT econ.*, row_number() OVER (ORDER BY from_stop, to_stop) AS rank FROM econ, a WHERE revenue_per_passenger < a.a),
fare AS (SELECT CASE WHEN profit_margin < 0 THEN 'high' ELSE 'medium' END AS priority,
                total_revenue * least(15.0, greatest(5.0, coalesce(20.0 - profit_margin, 5.0))) / 200.0 AS impact
         FROM fk WHERE rank <= 3),
p AS (SELECT quantile_cont(total_passengers, 0.75) AS p75 FROM econ),
qk AS (SELECT econ.*, row_number() OVER (ORDER BY from_stop, to_stop) AS pick FROM econ, p WHERE total_passengers > p.p75),
freq AS (SELECT 'high' AS priority FROM qk WHERE pick <= 2 AND avg_passengers > 40),
ck AS (SELECT row_number() OVER (ORDER BY from_stop, to_stop) AS rank FROM econ WHERE avg_passengers < 25),
cap AS (SELECT 'medium' AS priority FROM ck WHERE rank <= 2),
recs AS (SELECT priority FROM fare UNION ALL SELECT priority FROM freq UNION ALL SELECT priority FROM cap)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM recs) AS total_recommendations,
       (SELECT CAST(count(*) FILTER (WHERE priority = 'high') AS BIGINT) FROM recs) AS high_priority_count,
       CAST(count(*) AS BIGINT) AS total_routes_analyzed, avg(profit_margin) AS avg_profit_margin,
       coalesce(sum(total_revenue), 0.0) AS total_revenue,
       (SELECT CAST(trunc(coalesce(sum(impact), 0.0)) AS BIGINT) FROM fare) AS optimization_potential
FROM econ
