-- Trips booked beyond 50 seats, worst first.
WITH r AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'route' ORDER BY seq),
a AS (SELECT bus_number, travel_date, from_stop, to_stop, CAST(coalesce(sum(coalesce(seats, 0)), 0) AS BIGINT) AS booked FROM r
      WHERE bus_number IS NOT NULL AND travel_date IS NOT NULL AND from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY booked - 50 DESC, bus_number, travel_date, from_stop, to_stop) AS BIGINT) AS rank,
       bus_number, travel_date, from_stop, to_stop, booked, CAST(booked - 50 AS BIGINT) AS overbooked_by
FROM a WHERE 50 - booked < 0
