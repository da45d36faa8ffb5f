-- Free seats per bus, date and corridor: timetabled trips and booked ones side by side.
WITH log AS (SELECT DISTINCT * FROM trips WHERE status <> 'cancelled'),
timetable AS (
  SELECT l.bus_number, CAST(l.departure AS DATE) AS travel_date, r.from_stop, r.to_stop, count(*) AS departures
  FROM log l JOIN routes r USING (route_code)
  WHERE l.bus_number IS NOT NULL AND r.from_stop IS NOT NULL AND r.to_stop IS NOT NULL
  GROUP BY ALL),
booked AS (
  SELECT bus_number, travel_date, from_stop, to_stop, sum(coalesce(seats, 0)) AS booked
  FROM (SELECT DISTINCT * FROM booking_requests WHERE kind = 'route')
  WHERE bus_number IS NOT NULL AND travel_date IS NOT NULL AND from_stop IS NOT NULL AND to_stop IS NOT NULL
  GROUP BY ALL),
plan AS (
  SELECT bus_number, travel_date, from_stop, to_stop, coalesce(departures, 0) AS departures,
         coalesce(booked, 0) AS booked
  FROM timetable FULL JOIN booked USING (bus_number, travel_date, from_stop, to_stop))
SELECT p.bus_number, travel_date, from_stop, to_stop, CAST(departures AS BIGINT) AS departures,
       coalesce(capacity, 50) AS capacity, CAST(booked AS BIGINT) AS booked,
       CAST(coalesce(capacity, 50) - booked AS BIGINT) AS available,
       round_even(CAST(booked AS DOUBLE) / nullif(coalesce(capacity, 50), 0) * 100.0, 1) AS occupancy_pct
FROM plan p LEFT JOIN buses b ON b.bus_number = p.bus_number
