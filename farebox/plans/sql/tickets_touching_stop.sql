-- Ticket rows starting or ending at the default stop.
SELECT from_stop, to_stop, time, passenger_count, fare, route_id, distance_km FROM tickets
WHERE from_stop = 'Velora Bus Station' OR to_stop = 'Velora Bus Station'
