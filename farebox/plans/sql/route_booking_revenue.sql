-- Booked route revenue per corridor and travel date.
WITH r AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'route' ORDER BY seq),
t AS (SELECT from_stop, to_stop, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
p AS (SELECT from_stop, to_stop, avg(fare) AS mf FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
j AS (SELECT r.*, coalesce(p.mf, 30.0) AS fare FROM r LEFT JOIN p ON p.from_stop = r.from_stop AND p.to_stop = r.to_stop)
SELECT from_stop, to_stop, travel_date, CAST(count(*) AS BIGINT) AS bookings, CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats,
       coalesce(sum(fare * seats), 0.0) AS revenue
FROM j WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND travel_date IS NOT NULL GROUP BY ALL
