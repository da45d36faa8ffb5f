-- Fare-increase picks: first 3 routes by name with revenue per passenger below the mean.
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
k AS (SELECT econ.*, CAST(row_number() OVER (ORDER BY from_stop, to_stop) AS BIGINT) AS rank
      FROM econ, a WHERE revenue_per_passenger < a.a),
i AS (SELECT k.*, least(15.0, greatest(5.0, coalesce(20.0 - profit_margin, 5.0))) AS inc FROM k WHERE rank <= 3)
SELECT rank, from_stop, to_stop, route_name, CASE WHEN profit_margin < 0 THEN 'high' ELSE 'medium' END AS priority,
       profit_margin, inc AS change_pct, avg_fare * (1.0 + inc / 100.0) AS new_fare, inc / 2.0 AS revenue_change_pct,
       -inc / 2.0 AS passenger_change_pct, total_revenue * inc / 200.0 AS expected_profit_impact, CAST(0.85 AS DOUBLE) AS confidence
FROM i
