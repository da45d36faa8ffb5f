-- Missing values per required column of the raw upload.
WITH c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE (from_stop IS NULL OR from_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS from_stop, count(*) FILTER (WHERE (to_stop IS NULL OR to_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS to_stop,
  count(*) FILTER (WHERE (time IS NULL OR time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS time, count(*) FILTER (WHERE (passenger_count IS NULL OR passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS passenger_count,
  count(*) FILTER (WHERE (fare IS NULL OR fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS fare FROM ticket_uploads),
u AS (SELECT 'from_stop' AS column_name, from_stop AS null_count, total FROM c
      UNION ALL SELECT 'to_stop', to_stop, total FROM c UNION ALL SELECT 'time', time, total FROM c
      UNION ALL SELECT 'passenger_count', passenger_count, total FROM c UNION ALL SELECT 'fare', fare, total FROM c)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       round_even((CASE WHEN total = 0 THEN NULL ELSE CAST(null_count AS DOUBLE) / CAST(total AS DOUBLE) END) * 100.0 * 100, 0) / 100 AS null_pct,
       null_count > 0 AS is_issue
FROM u
