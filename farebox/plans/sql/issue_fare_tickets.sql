-- Fare-based requests judged and issued as day tickets.
WITH f AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'fare' ORDER BY seq),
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
              CASE WHEN reject_reason IS NULL THEN 'active' END AS status FROM fj)
SELECT seq, accepted, reject_reason, ticket_id, passenger_name, passenger_phone, passenger_email, fare_amount, distance_km,
       travel_date, payment_method, booking_time, valid_until, status,
       CASE WHEN accepted THEN '{"ticket_id":' || to_json(ticket_id) || ',"passenger":' || to_json(passenger_name)
            || ',"fare":' || (CASE WHEN fare_amount = trunc(fare_amount) THEN CAST(CAST(fare_amount AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(fare_amount AS VARCHAR) END)
            || ',"distance_km":' || (CASE WHEN distance_km = trunc(distance_km) THEN CAST(CAST(distance_km AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(distance_km AS VARCHAR) END)
            || ',"valid_until":"' || strftime(valid_until, '%Y-%m-%dT%H:%M:%S') || '","payment":' || to_json(payment_method) || '}' END AS qr_data
FROM ft
