-- Stop demand for 2025-12-20..31 and 2026-01-01..12, side by side.
WITH t AS (SELECT from_stop, to_stop, passenger_count,
                  time >= TIMESTAMP '2025-12-20 00:00:00' AND time <= TIMESTAMP '2025-12-31 23:59:59' AS w1,
                  time >= TIMESTAMP '2026-01-01 00:00:00' AND time <= TIMESTAMP '2026-01-12 23:59:59' AS w2
           FROM tickets),
e AS (SELECT from_stop AS stop, passenger_count AS pax, w1, w2 FROM t WHERE w1 OR w2
      UNION ALL SELECT to_stop, passenger_count, w1, w2 FROM t WHERE w1 OR w2),
s AS (SELECT stop, CAST(coalesce(sum(pax) FILTER (WHERE w1), 0) AS BIGINT) AS first_demand,
             CAST(coalesce(sum(pax) FILTER (WHERE w2), 0) AS BIGINT) AS second_demand
      FROM e WHERE stop IS NOT NULL GROUP BY stop)
SELECT stop, first_demand, second_demand, second_demand - first_demand AS change,
       round_even((CASE WHEN first_demand = 0 THEN NULL ELSE CAST(second_demand - first_demand AS DOUBLE) / CAST(first_demand AS DOUBLE) END) * 100.0 * 100, 0) / 100 AS change_pct
FROM s
