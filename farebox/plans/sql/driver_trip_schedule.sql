-- Eight trips on 2026-06-30 for every crew member.
WITH p AS (SELECT person_id, min(bus_number) AS bus_number FROM crew WHERE person_type IN ('driver', 'conductor') GROUP BY person_id),
x AS (SELECT p.*, i FROM p, range(8) r(i))
SELECT person_id, CAST(i + 1 AS BIGINT) AS trip_number, bus_number,
       TIMESTAMP '2026-06-30 06:00:00' + INTERVAL 1 MINUTE * (90 * i) AS departure,
       CASE WHEN i % 2 = 0 THEN 'Velora Bus Station → Korugudi Tech Park' ELSE 'Korugudi Tech Park → Velora Bus Station' END AS route,
       CAST(45 AS BIGINT) AS duration_min, CASE WHEN i < 3 THEN 'completed' ELSE 'upcoming' END AS status,
       CAST(CASE WHEN i BETWEEN 3 AND 6 THEN 60 + 5 * i ELSE 40 END AS BIGINT) AS expected_load_pct
FROM x
