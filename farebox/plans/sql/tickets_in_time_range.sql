-- With no bound given, every ticket row.
SELECT from_stop, to_stop, time, passenger_count, fare, route_id, distance_km FROM tickets
