-- Smaller-bus picks: first 2 routes by name with mean load below 25.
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
k AS (SELECT econ.*, CAST(row_number() OVER (ORDER BY from_stop, to_stop) AS BIGINT) AS rank FROM econ WHERE avg_passengers < 25)
SELECT rank, from_stop, to_stop, route_name, 'medium' AS priority, avg_passengers, avg_passengers / 50.0 * 100.0 AS utilization_pct,
       CASE WHEN estimated_cost = 0 THEN NULL ELSE 18.0 * total_revenue / estimated_cost END AS margin_improvement_pct,
       CAST(54000.0 AS DOUBLE) AS expected_profit_impact, CAST(0.82 AS DOUBLE) AS confidence
FROM k WHERE rank <= 2
