-- Quality score of the raw upload.
WITH n AS (SELECT CASE WHEN route_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE route_id END AS route_id, CASE WHEN from_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE from_stop END AS from_stop, CASE WHEN to_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE to_stop END AS to_stop,
             CASE WHEN isnan(try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE) END AS passenger_count, CASE WHEN isnan(try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE) END AS fare, CASE WHEN distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distance_km END AS distance_km,
             CASE WHEN trip_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE trip_date END AS trip_date, CASE WHEN time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE time END AS time,
             (passenger_count IS NULL OR passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS pc_missing, (fare IS NULL OR fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AS fare_missing FROM ticket_uploads),
g AS (SELECT route_id, from_stop, to_stop, passenger_count, fare, distance_km, trip_date, time, count(*) AS n,
             count(*) FILTER (WHERE pc_missing) AS pc_missing, count(*) FILTER (WHERE fare_missing) AS fare_missing
      FROM n GROUP BY ALL),
s AS (SELECT coalesce(sum(n), 0) AS total_rows, coalesce(sum(n - 1), 0) AS duplicate_rows,
             coalesce(sum(n) FILTER (WHERE from_stop IS NULL), 0) AS nf, coalesce(sum(n) FILTER (WHERE to_stop IS NULL), 0) AS nt,
             coalesce(sum(n) FILTER (WHERE time IS NULL), 0) AS ntm, coalesce(sum(pc_missing), 0) AS np, coalesce(sum(fare_missing), 0) AS nfa,
             coalesce(sum(n) FILTER (WHERE passenger_count < 0), 0) AS gp, coalesce(sum(n) FILTER (WHERE fare < 0), 0) AS gf FROM g),
l AS (SELECT CAST(total_rows AS BIGINT) AS total_rows,
             list_filter([CASE WHEN nf > 0 THEN 'from_stop' END, CASE WHEN nt > 0 THEN 'to_stop' END, CASE WHEN ntm > 0 THEN 'time' END,
                          CASE WHEN np > 0 THEN 'passenger_count' END, CASE WHEN nfa > 0 THEN 'fare' END], lambda x: x IS NOT NULL) AS null_columns,
             list_filter([CASE WHEN gp > 0 THEN 'passenger_count' END, CASE WHEN gf > 0 THEN 'fare' END], lambda x: x IS NOT NULL) AS negative_columns,
             CAST(duplicate_rows AS BIGINT) AS duplicate_rows FROM s)
SELECT total_rows, null_columns, negative_columns, duplicate_rows,
       CAST(len(null_columns) + len(negative_columns) + CASE WHEN duplicate_rows > 0 THEN 1 ELSE 0 END AS BIGINT) AS issue_count,
       CAST(greatest(0, 100 - 10 * (len(null_columns) + len(negative_columns) + CASE WHEN duplicate_rows > 0 THEN 1 ELSE 0 END)) AS BIGINT) AS quality_score
FROM l
