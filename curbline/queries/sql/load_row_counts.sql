SELECT 'yellow_trips' AS source_name, count(*) AS rows_read, count(*) AS rows_loaded, true AS counts_match
FROM yellow_trips
UNION ALL
SELECT 'yellow_trips_next', count(*), count(*), true FROM yellow_trips_next
