-- Brute force: every mapped stop against every bus's latest position.
WITH snap AS (SELECT DISTINCT ON (bus_number) bus_number, route, status, lat, lng, reported_at FROM vehicle_positions
         ORDER BY bus_number, reported_at DESC, lat ASC NULLS LAST, lng ASC NULLS LAST, route ASC NULLS LAST, status ASC NULLS LAST),
d AS (SELECT s.name AS stop, v.bus_number, v.route, v.status, sqrt((s.lat - v.lat) ^ 2 + (s.lng - v.lng) ^ 2) AS distance
      FROM stops s, snap v WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL AND v.lat IS NOT NULL AND v.lng IS NOT NULL)
SELECT DISTINCT ON (stop) stop, bus_number, route, status, distance FROM d ORDER BY stop, distance, bus_number
