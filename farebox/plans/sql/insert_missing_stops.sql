-- The stop dimension plus stop names seen in tickets that it lacks.
WITH seen AS (SELECT DISTINCT s FROM (SELECT from_stop AS s FROM tickets UNION ALL SELECT to_stop FROM tickets) WHERE s IS NOT NULL)
SELECT name, code, lat, lng, false AS is_new FROM stops
UNION ALL
SELECT s, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), true FROM seen WHERE s NOT IN (SELECT name FROM stops)
