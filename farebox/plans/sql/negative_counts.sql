-- Negative values of the two numeric upload columns once read as numbers.
WITH c AS (SELECT count(*) FILTER (WHERE CASE WHEN isnan(try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE passenger_count END) AS DOUBLE) END < 0) AS pc, count(*) FILTER (WHERE CASE WHEN isnan(try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE)) THEN NULL ELSE try_cast(trim(CASE WHEN fare IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE fare END) AS DOUBLE) END < 0) AS fare FROM ticket_uploads)
SELECT 'passenger_count' AS column_name, CAST(pc AS BIGINT) AS negative_count, pc > 0 AS is_issue FROM c
UNION ALL SELECT 'fare', CAST(fare AS BIGINT), fare > 0 FROM c
