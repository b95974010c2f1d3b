SELECT 'yellow_trips' AS source_name, trip_id, NULL::VARCHAR AS column_name, NULL::VARCHAR AS value
FROM yellow_trips_staged
UNION ALL
SELECT 'yellow_trips_next', trip_id, if(dispatch_note IS NULL, NULL, 'dispatch_note'), dispatch_note
FROM yellow_trips_next_staged POSITIONAL JOIN (SELECT dispatch_note FROM yellow_trips_next)
