-- Driver and conductor of every bus in the position feed.
WITH cw AS (SELECT bus_number,
              max(person_id) FILTER (WHERE person_type = 'driver') AS d_id, max(name) FILTER (WHERE person_type = 'driver') AS d_name,
              max(rating) FILTER (WHERE person_type = 'driver') AS d_rating, count(*) FILTER (WHERE person_type = 'driver') AS d_n,
              max(person_id) FILTER (WHERE person_type = 'conductor') AS c_id, max(name) FILTER (WHERE person_type = 'conductor') AS c_name,
              max(rating) FILTER (WHERE person_type = 'conductor') AS c_rating, count(*) FILTER (WHERE person_type = 'conductor') AS c_n
       FROM crew GROUP BY bus_number),
b AS (SELECT DISTINCT bus_number FROM vehicle_positions)
SELECT b.bus_number,
       CASE WHEN cw.bus_number IS NULL THEN 'UNKNOWN' ELSE d_id END AS driver_id,
       CASE WHEN cw.bus_number IS NULL THEN 'Driver information not available' ELSE d_name END AS driver_name,
       CASE WHEN cw.bus_number IS NULL THEN 0.0 ELSE d_rating END AS driver_rating,
       CASE WHEN cw.bus_number IS NULL THEN 'UNKNOWN' ELSE c_id END AS conductor_id,
       CASE WHEN cw.bus_number IS NULL THEN 'Conductor information not available' ELSE c_name END AS conductor_name,
       CASE WHEN cw.bus_number IS NULL THEN 0.0 ELSE c_rating END AS conductor_rating
FROM b LEFT JOIN cw ON cw.bus_number = b.bus_number
