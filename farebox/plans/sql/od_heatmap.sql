-- Dense passenger grid between the first 20 stops in code-point order.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
s AS (SELECT stop FROM (SELECT from_stop AS stop FROM t UNION SELECT to_stop FROM t) WHERE stop IS NOT NULL),
f AS (SELECT stop, CAST(row_number() OVER (ORDER BY stop) - 1 AS BIGINT) AS idx FROM s ORDER BY stop LIMIT 20),
c AS (SELECT from_stop, to_stop, sum(passenger_count) AS pax FROM t GROUP BY from_stop, to_stop)
SELECT a.idx AS row_index, b.idx AS col_index, a.stop AS from_stop, b.stop AS to_stop,
       CAST(coalesce(c.pax, 0) AS BIGINT) AS passenger_count
FROM f a CROSS JOIN f b LEFT JOIN c ON c.from_stop = a.stop AND c.to_stop = b.stop
