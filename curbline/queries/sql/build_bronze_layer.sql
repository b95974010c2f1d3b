SELECT 'stg_taxi_trips' AS table_name, count(*) AS n_rows, count(DISTINCT trip_id) AS n_keys, 21 AS n_columns
FROM raw_trips_staged
UNION ALL
SELECT 'stg_taxi_trips_clean', count(*), count(DISTINCT trip_id), 20 FROM raw_trips_clean
UNION ALL
SELECT 'stg_taxi_trips_rejected', count(*), count(DISTINCT trip_id), 21
FROM raw_trips_staged WHERE reason_flag <> 'Valid'
