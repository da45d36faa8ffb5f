-- Accepted complaints per crew member for every hundred completed trips.
WITH log AS (SELECT DISTINCT * FROM trips WHERE status = 'completed'),
ran AS (
  SELECT person_id, count(*) AS trips_run
  FROM (SELECT trip_id, driver_id AS person_id FROM log UNION SELECT trip_id, conductor_id FROM log)
  WHERE person_id IS NOT NULL GROUP BY person_id),
named AS (
  SELECT person_id, count(DISTINCT seq) AS complaints FROM complaint_requests
  WHERE person_id IS NOT NULL
    AND category IN ('rude_behaviour', 'ticket_issue', 'unsafe_driving', 'corruption', 'other')
  GROUP BY person_id),
names AS (SELECT DISTINCT ON (person_id) person_id, name FROM crew ORDER BY person_id, bus_number, person_type)
SELECT person_id, name, coalesce(trips_run, 0) AS trips_run, coalesce(complaints, 0) AS complaints,
       CAST(coalesce(complaints, 0) AS DOUBLE) / trips_run * 100 AS complaints_per_100_trips
FROM ran FULL JOIN named USING (person_id) LEFT JOIN names USING (person_id)
