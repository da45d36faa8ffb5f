-- Frequency picks: first 2 routes by name above the 75th percentile, then mean load above 40.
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
p AS (SELECT quantile_cont(total_passengers, 0.75) AS p75 FROM econ),
k AS (SELECT econ.*, row_number() OVER (ORDER BY from_stop, to_stop) AS pick FROM econ, p WHERE total_passengers > p.p75),
kept AS (SELECT * FROM k WHERE pick <= 2 AND avg_passengers > 40)
SELECT CAST(row_number() OVER (ORDER BY pick) AS BIGINT) AS rank, from_stop, to_stop, route_name, 'high' AS priority,
       total_passengers, avg_passengers, CAST(25.0 AS DOUBLE) AS change_pct, CAST(7.5 AS DOUBLE) AS passenger_change_pct, CAST(7.5 AS DOUBLE) AS revenue_change_pct,
       CAST(trunc(total_passengers / avg_passengers * 0.25) AS BIGINT) AS additional_trips,
       total_revenue * 0.075 AS expected_profit_impact, CAST(0.78 AS DOUBLE) AS confidence
FROM kept
