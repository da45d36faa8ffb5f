-- Rows, distinct stop names and time range.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT from_stop AS s FROM tickets UNION SELECT to_stop FROM tickets) WHERE s IS NOT NULL) AS BIGINT) AS unique_stops,
       min(time) AS earliest_time, max(time) AS latest_time
FROM tickets
