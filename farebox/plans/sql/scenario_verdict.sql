-- ROI verdict and percentage changes of the planning grid.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
g AS (SELECT CAST(i * 5 + j AS BIGINT) AS scenario_id, CAST(25 * i - 50 AS DOUBLE) AS f, CAST(25 * j - 25 AS DOUBLE) AS q,
             CAST(15 * i - 30 AS BIGINT) AS c
      FROM range(5) a(i), range(5) b(j)),
n AS (SELECT CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS P, coalesce(sum(fare), 0.0) AS V, avg(fare) AS m,
             coalesce(sum(fare * passenger_count), 0.0) AS W FROM t),
w0 AS (SELECT g.*, n.*, (1.0 - 0.5 * f / 100.0) * (1.0 + 0.3 * q / 100.0) AS d FROM g, n),
w1 AS (SELECT w0.*, P * d AS pd FROM w0),
w2 AS (SELECT w1.*, pd * m * (1.0 + f / 100.0) AS r2, 500000.0 * (1.0 + q / 100.0) AS cost_after FROM w1),
w3 AS (SELECT w2.*, V - 500000.0 AS profit_before, r2 - cost_after AS profit_after FROM w2),
w AS (SELECT w3.*, profit_after - profit_before AS profit_change,
             CASE WHEN q = 0 THEN 0.0 ELSE (profit_after - profit_before) / abs(500000.0 * q / 100.0) * 100.0 END AS roi FROM w3)
SELECT scenario_id, roi, CASE WHEN roi > 20 THEN 'Excellent investment opportunity' WHEN roi > 10 THEN 'Good return expected' WHEN roi > 0 THEN 'Moderate returns' ELSE 'Reconsider this scenario' END AS verdict,
       CASE WHEN profit_before = 0 THEN NULL ELSE (profit_after - profit_before) / profit_before * 100.0 END AS profit_change_pct,
       (CAST(65 + c AS DOUBLE) - 65.0) / 65.0 * 100.0 AS utilization_change_pct
FROM w
