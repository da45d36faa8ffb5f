-- Buses per latest status, usable positions and buses silent for over 24 hours.
WITH snap AS (SELECT DISTINCT ON (bus_number) bus_number, route, status, lat, lng, reported_at FROM vehicle_positions
              ORDER BY bus_number, reported_at DESC, lat ASC NULLS LAST, lng ASC NULLS LAST, route ASC NULLS LAST, status ASC NULLS LAST),
newest AS (SELECT max(reported_at) AS t FROM snap)
SELECT status, CAST(count(*) AS BIGINT) AS buses,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)) AS BIGINT) AS with_position,
       min(reported_at) AS oldest_report, max(reported_at) AS newest_report,
       CAST(count(*) FILTER (WHERE reported_at < (SELECT t FROM newest) - INTERVAL 24 HOUR) AS BIGINT) AS silent_buses
FROM snap GROUP BY status
