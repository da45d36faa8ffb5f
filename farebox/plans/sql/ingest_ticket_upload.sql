-- The typed ticket rows of the upload.
SELECT CASE WHEN from_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE from_stop END AS from_stop, CASE WHEN to_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE to_stop END AS to_stop, CASE WHEN regexp_matches(CASE WHEN trip_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE trip_date END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(CASE WHEN time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE time END, '^[0-9]{1,2}:[0-9]{2}$')
          THEN try_strptime(trip_date || ' ' || lpad(time, 5, '0'), '%Y-%m-%d %H:%M') END AS time,
       CAST(trunc(CASE WHEN isnan(try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE) END) AS BIGINT) AS passenger_count, CASE WHEN isnan(try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE) END AS fare,
       CASE WHEN route_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE route_id END AS route_id, CASE WHEN distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE distance_km END AS distance_km, CASE WHEN trip_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE trip_date END AS trip_date
FROM ticket_uploads
