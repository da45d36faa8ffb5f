-- The five busiest hours of day; the earlier hour wins ties.
WITH t AS (SELECT from_stop, to_stop, time, passenger_count, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare FROM tickets),
h AS (SELECT CAST(hour(time) AS BIGINT) AS hour, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passenger_count
      FROM t WHERE time IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY passenger_count DESC, hour) AS BIGINT) AS rank, hour, passenger_count FROM h)
SELECT rank, hour, passenger_count FROM r WHERE rank <= 5
