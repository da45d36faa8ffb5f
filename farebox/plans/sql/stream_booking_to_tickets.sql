-- Ticket rows appended for every distinct route booking seq.
WITH r AS (SELECT DISTINCT ON (seq) * FROM booking_requests WHERE kind = 'route' ORDER BY seq),
t AS (SELECT from_stop, to_stop, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
p AS (SELECT from_stop, to_stop, avg(fare) AS mf FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop)
SELECT r.seq, r.from_stop, r.to_stop,
       CASE WHEN regexp_matches(r.travel_time, '^[0-9]{1,2}:[0-9]{2}$')
            THEN try_strptime(strftime(r.travel_date, '%Y-%m-%d') || ' ' || lpad(r.travel_time, 5, '0'), '%Y-%m-%d %H:%M') END AS time,
       r.seats AS passenger_count, coalesce(p.mf, 30.0) AS fare
FROM r LEFT JOIN p ON p.from_stop = r.from_stop AND p.to_stop = r.to_stop
