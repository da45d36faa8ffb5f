-- Pairs of a person's trips that overlap in time, counted per trip.
WITH log AS (
  SELECT trip_id, bus_number, departure, driver_id, conductor_id,
         departure + to_minutes(CASE WHEN duration_min >= 1 THEN duration_min ELSE 45 END) AS ends_at
  FROM (SELECT DISTINCT * FROM trips WHERE status <> 'cancelled') LEFT JOIN routes USING (route_code)),
duty AS (
  SELECT driver_id AS person_id, trip_id, bus_number, departure, ends_at FROM log WHERE driver_id IS NOT NULL
  UNION SELECT conductor_id, trip_id, bus_number, departure, ends_at FROM log WHERE conductor_id IS NOT NULL)
SELECT a.person_id, a.trip_id, a.bus_number, a.departure, a.ends_at, count(*) AS clashes
FROM duty a JOIN duty b ON a.person_id = b.person_id AND a.trip_id <> b.trip_id
 AND a.departure < b.ends_at AND b.departure < a.ends_at
GROUP BY ALL
