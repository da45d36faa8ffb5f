-- Per stop, the hour with most passengers over rows touching it; earliest on ties; 8 if none.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
e AS (SELECT from_stop AS stop, hour(time) AS hour, passenger_count FROM t
          UNION ALL SELECT to_stop, hour(time), passenger_count FROM t WHERE to_stop IS DISTINCT FROM from_stop),
sh AS (SELECT stop, hour, coalesce(sum(passenger_count), 0) AS pax FROM e WHERE stop IS NOT NULL GROUP BY stop, hour),
best AS (SELECT stop, hour, pax, row_number() OVER (PARTITION BY stop ORDER BY pax DESC, hour) AS rn FROM sh WHERE hour IS NOT NULL),
stops_all AS (SELECT DISTINCT stop FROM e WHERE stop IS NOT NULL),
pk AS (SELECT a.stop, CAST(coalesce(b.hour, 8) AS BIGINT) AS peak_hour, CAST(b.pax AS BIGINT) AS peak_passengers
       FROM stops_all a LEFT JOIN best b ON a.stop = b.stop AND b.rn = 1)
SELECT stop, peak_hour, peak_passengers FROM pk
