-- All issued tickets of both kinds, newest first.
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
              'confirmed' AS status, requested_at AS booking_time FROM j),
f AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'fare' ORDER BY seq),
fj AS (SELECT f.*, CASE WHEN NOT coalesce(fare_amount BETWEEN 10 AND 500, false) THEN 'fare_out_of_range'
                        WHEN passenger_name IS NULL OR NOT regexp_matches(passenger_name, '[^\s\p{Z}\x0B\x{85}]') THEN 'missing_name'
                        WHEN NOT coalesce(length(passenger_phone) = 10, false) THEN 'bad_phone'
                        WHEN travel_date IS NULL THEN 'missing_date'
                        WHEN payment_method IS NULL THEN 'missing_payment' END AS reject_reason FROM f),
ft AS (SELECT seq, reject_reason IS NULL AS accepted, reject_reason,
              CASE WHEN reject_reason IS NULL THEN 'TKT' || strftime(requested_at, '%Y%m%d%H%M%S') || CAST(seq AS VARCHAR) END AS ticket_id,
              passenger_name, passenger_phone, passenger_email, fare_amount,
              CASE WHEN reject_reason IS NULL THEN round_even(fare_amount / 2.0 * 100, 0) / 100 END AS distance_km,
              travel_date, payment_method,
              CASE WHEN reject_reason IS NULL THEN requested_at END AS booking_time,
              CASE WHEN reject_reason IS NULL THEN CAST(travel_date AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds' END AS valid_until,
              CASE WHEN reject_reason IS NULL THEN 'active' END AS status FROM fj),
iss AS (SELECT seq, ticket_id, 'route' AS kind, passenger_name, passenger_phone, passenger_email, travel_date, booking_time, status,
               CAST(NULL AS TIMESTAMP) AS valid_until, CAST(NULL AS DOUBLE) AS fare_amount, total_fare FROM rb
        UNION ALL
        SELECT seq, ticket_id, 'fare', passenger_name, passenger_phone, passenger_email, travel_date, booking_time, status,
               valid_until, fare_amount, CAST(NULL AS DOUBLE) FROM ft WHERE accepted)
SELECT CAST(row_number() OVER (ORDER BY booking_time DESC, seq DESC) AS BIGINT) AS position, seq, ticket_id, kind, passenger_phone,
       passenger_email, booking_time, travel_date, CASE WHEN kind = 'route' THEN total_fare ELSE fare_amount END AS amount, status
FROM iss
