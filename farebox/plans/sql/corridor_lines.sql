-- The 15 busiest corridors with coordinates at both ends; unmapped ends drop the corridor.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
c AS (SELECT from_stop, to_stop, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count
      FROM t WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop),
r AS (SELECT CAST(row_number() OVER (ORDER BY passenger_count DESC, from_stop, to_stop) AS BIGINT) AS rank, * FROM c)
SELECT r.rank, r.from_stop, r.to_stop, r.passenger_count, a.lat AS from_lat, a.lng AS from_lng, b.lat AS to_lat, b.lng AS to_lng
FROM r JOIN stops a ON a.name = r.from_stop JOIN stops b ON b.name = r.to_stop
WHERE r.rank <= 15 AND a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
