-- Every non-null stop name at either end.
SELECT stop FROM (SELECT from_stop AS stop FROM tickets UNION SELECT to_stop FROM tickets) WHERE stop IS NOT NULL
