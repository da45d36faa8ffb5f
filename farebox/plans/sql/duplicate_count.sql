-- Rows beyond the first of each group equal after reading the numbers.
WITH n AS (SELECT CASE WHEN route_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE route_id END AS route_id, CASE WHEN from_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE from_stop END AS from_stop, CASE WHEN to_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE to_stop END AS to_stop,
             CASE WHEN isnan(try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE) END AS passenger_count, CASE WHEN isnan(try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE) END AS fare, CASE WHEN distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distance_km END AS distance_km,
             CASE WHEN trip_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE trip_date END AS trip_date, CASE WHEN time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE time END AS time,
             (passenger_count IS NULL OR passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS pc_missing, (fare IS NULL OR fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS fare_missing FROM ticket_uploads),
g AS (SELECT route_id, from_stop, to_stop, passenger_count, fare, distance_km, trip_date, time, count(*) AS n,
             count(*) FILTER (WHERE pc_missing) AS pc_missing, count(*) FILTER (WHERE fare_missing) AS fare_missing
      FROM n GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows,
       coalesce(round_even((CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE CAST(sum(n - 1) AS DOUBLE) / CAST(sum(n) AS DOUBLE) END) * 100.0 * 100, 0) / 100, 0.0) AS duplicate_pct
FROM g
