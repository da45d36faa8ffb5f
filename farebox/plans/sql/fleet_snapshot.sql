-- The latest report of every bus.
WITH snap AS (SELECT DISTINCT ON (bus_number) bus_number, route, status, lat, lng, reported_at FROM vehicle_positions
         ORDER BY bus_number, reported_at DESC, lat ASC NULLS LAST, lng ASC NULLS LAST, route ASC NULLS LAST, status ASC NULLS LAST)
SELECT * FROM snap
