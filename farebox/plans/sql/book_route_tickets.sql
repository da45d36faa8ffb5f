-- Route booking records priced at the corridor's mean fare, or 30.
WITH r AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'route' ORDER BY seq),
t AS (SELECT from_stop, to_stop, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
p AS (SELECT from_stop, to_stop, avg(fare) AS mf FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
j AS (SELECT r.*, coalesce(p.mf, 30.0) AS fare, 'TKT' || strftime(r.requested_at, '%Y%m%d%H%M%S') || CAST(r.seq AS VARCHAR) AS ticket_id
      FROM r LEFT JOIN p ON p.from_stop = r.from_stop AND p.to_stop = r.to_stop),
rb AS (SELECT seq, ticket_id, from_stop, to_stop, passenger_name, passenger_phone, passenger_email, travel_date, travel_time, bus_number, seats,
              fare AS fare_per_seat, fare * seats AS total_fare,
              CASE WHEN fare = 0 THEN 12.0 ELSE round_even(fare / 2.5 * 100, 0) / 100 END AS distance_km,
              CASE WHEN seats >= 1 THEN list_transform(range(1, seats + 1), lambda i: CAST(i AS VARCHAR) || 'A') ELSE CAST([] AS VARCHAR[]) END AS seat_numbers,
              concat_ws('|', 'BUSQR', ticket_id, from_stop, to_stop, strftime(travel_date, '%Y-%m-%d'), CAST(seats AS VARCHAR)) AS qr_data,
              'confirmed' AS status, requested_at AS booking_time FROM j)
SELECT * FROM rb
