-- Upload rows with a time whose date and time do not form a timestamp.
SELECT CAST(count(*) FILTER (WHERE NOT (time IS NULL OR time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE NOT (time IS NULL OR time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) AND (CASE WHEN regexp_matches(CASE WHEN trip_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE trip_date END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(CASE WHEN time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE time END, '^[0-9]{1,2}:[0-9]{2}$')
          THEN try_strptime(trip_date || ' ' || lpad(time, 5, '0'), '%Y-%m-%d %H:%M') END) IS NULL) AS BIGINT) AS invalid_time_count
FROM ticket_uploads
