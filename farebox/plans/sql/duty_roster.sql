-- One duty per fully crewed bus on 2026-06-30.
WITH cw AS (SELECT bus_number,
              max(person_id) FILTER (WHERE person_type = 'driver') AS d_id, max(name) FILTER (WHERE person_type = 'driver') AS d_name,
              max(rating) FILTER (WHERE person_type = 'driver') AS d_rating, count(*) FILTER (WHERE person_type = 'driver') AS d_n,
              max(person_id) FILTER (WHERE person_type = 'conductor') AS c_id, max(name) FILTER (WHERE person_type = 'conductor') AS c_name,
              max(rating) FILTER (WHERE person_type = 'conductor') AS c_rating, count(*) FILTER (WHERE person_type = 'conductor') AS c_n
       FROM crew GROUP BY bus_number),
snap AS (SELECT DISTINCT ON (bus_number) bus_number, route, status, lat, lng, reported_at FROM vehicle_positions
         ORDER BY bus_number, reported_at DESC, lat ASC NULLS LAST, lng ASC NULLS LAST, route ASC NULLS LAST, status ASC NULLS LAST)
SELECT cw.bus_number, DATE '2026-06-30' AS duty_date, d_id AS driver_id, d_name AS driver_name, c_id AS conductor_id, c_name AS conductor_name,
       snap.route, '06:00' AS shift_start, '14:00' AS shift_end, 'scheduled' AS status
FROM cw LEFT JOIN snap ON snap.bus_number = cw.bus_number WHERE d_n > 0 AND c_n > 0
