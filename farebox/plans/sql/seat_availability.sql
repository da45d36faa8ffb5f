-- Booked and free seats per bus, date and corridor at 50 seats.
WITH r AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'route' ORDER BY seq),
a AS (SELECT bus_number, travel_date, from_stop, to_stop, CAST(coalesce(sum(coalesce(seats, 0)), 0) AS BIGINT) AS booked FROM r
      WHERE bus_number IS NOT NULL AND travel_date IS NOT NULL AND from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY ALL)
SELECT bus_number, travel_date, from_stop, to_stop, booked, CAST(50 - booked AS BIGINT) AS available,
       round_even(CAST(booked AS DOUBLE) / 50.0 * 100.0 * 10, 0) / 10 AS occupancy_pct FROM a
