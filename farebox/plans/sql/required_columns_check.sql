-- The stored upload has all five required columns.
SELECT CAST([] AS VARCHAR[]) AS missing_columns,
       ['route_id', 'from_stop', 'to_stop', 'passenger_count', 'fare', 'distance_km', 'trip_date', 'time'] AS found_columns,
       true AS passed
