-- Stop demand with peak hour, traffic tier and coordinates.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
s AS (SELECT stop, CAST(sum(b) AS BIGINT) AS boarding, CAST(sum(a) AS BIGINT) AS alighting
      FROM (SELECT from_stop AS stop, coalesce(passenger_count, 0) AS b, 0 AS a FROM t
            UNION ALL SELECT to_stop, 0, coalesce(passenger_count, 0) FROM t) e
      WHERE stop IS NOT NULL GROUP BY stop),
e AS (SELECT from_stop AS stop, hour(time) AS hour, passenger_count FROM t
          UNION ALL SELECT to_stop, hour(time), passenger_count FROM t WHERE to_stop IS DISTINCT FROM from_stop),
sh AS (SELECT stop, hour, coalesce(sum(passenger_count), 0) AS pax FROM e WHERE stop IS NOT NULL GROUP BY stop, hour),
best AS (SELECT stop, hour, pax, row_number() OVER (PARTITION BY stop ORDER BY pax DESC, hour) AS rn FROM sh WHERE hour IS NOT NULL),
stops_all AS (SELECT DISTINCT stop FROM e WHERE stop IS NOT NULL),
pk AS (SELECT a.stop, CAST(coalesce(b.hour, 8) AS BIGINT) AS peak_hour, CAST(b.pax AS BIGINT) AS peak_passengers
       FROM stops_all a LEFT JOIN best b ON a.stop = b.stop AND b.rn = 1)
SELECT s.stop, s.boarding, s.alighting, s.boarding + s.alighting AS total_demand, pk.peak_hour,
       CASE WHEN s.boarding + s.alighting > 1000 THEN 'High Traffic' WHEN s.boarding + s.alighting > 500 THEN 'Medium Traffic' ELSE 'Low Traffic' END AS traffic,
       st.lat, st.lng
FROM s JOIN pk ON pk.stop = s.stop LEFT JOIN stops st ON st.name = s.stop
WHERE s.boarding + s.alighting >= 0
