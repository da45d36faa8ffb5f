-- Passenger-weighted projection of the planning grid.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
g AS (SELECT CAST(i * 5 + j AS BIGINT) AS scenario_id, CAST(25 * i - 50 AS DOUBLE) AS f, CAST(25 * j - 25 AS DOUBLE) AS q,
             CAST(15 * i - 30 AS BIGINT) AS c
      FROM range(5) a(i), range(5) b(j)),
n AS (SELECT CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS P, coalesce(sum(fare), 0.0) AS V, avg(fare) AS m,
             coalesce(sum(fare * passenger_count), 0.0) AS W FROM t),
w0 AS (SELECT g.*, CAST(n.P AS DOUBLE) AS P, n.V, n.W, (1.0 - 0.5 * f / 100.0) * (1.0 + q / 100.0) AS d FROM g, n),
w1 AS (SELECT w0.*, P * d AS pa, W * d * (1.0 + f / 100.0) AS ra FROM w0)
SELECT scenario_id, f AS fare_change_percent, q AS frequency_change_percent, P AS passengers_before, pa AS passengers_after,
       V AS revenue_before, ra AS revenue_after, ra - V AS revenue_change,
       round_even((CASE WHEN V = 0 THEN NULL ELSE (ra - V) / V END) * 100.0 * 100, 0) / 100 AS revenue_change_pct,
       pa - P AS passenger_change,
       round_even((CASE WHEN P = 0 THEN NULL ELSE (pa - P) / P END) * 100.0 * 100, 0) / 100 AS passenger_change_pct
FROM w1
