WITH stored AS (
    SELECT 'stg_taxi_trips' AS table_name, trip_id FROM raw_trips_staged
    UNION ALL
    SELECT if(reason_flag = 'Valid', 'stg_taxi_trips_clean', 'stg_taxi_trips_rejected'), trip_id
    FROM raw_trips_staged
),
counts AS (SELECT table_name, trip_id, count(*) AS n FROM stored GROUP BY ALL),
names AS (
    SELECT unnest(['stg_taxi_trips', 'stg_taxi_trips_clean', 'stg_taxi_trips_rejected']) AS table_name
),
results AS (
    SELECT table_name, 'trip_id' AS column_name, 'unique' AS check_name, count(*) FILTER (n > 1) AS failures
    FROM names LEFT JOIN counts USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT table_name, 'trip_id', 'not_null', coalesce(sum(n) FILTER (trip_id IS NULL), 0)::BIGINT
    FROM names LEFT JOIN counts USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT 'stg_taxi_trips', 'reason_flag', 'not_null', count(*)
    FROM raw_trips_staged WHERE reason_flag IS NULL
    UNION ALL
    SELECT 'stg_taxi_trips', 'reason_flag', 'accepted_values', count(DISTINCT reason_flag)
    FROM raw_trips_staged
    WHERE reason_flag NOT IN (
        'Valid', 'Invalid pickup_datetime', 'Invalid dropoff_datetime', 'Invalid trip_distance'
    )
)
SELECT *, failures = 0 AS passed FROM results
