WITH stored AS (
    SELECT 'stg_taxi_trips' AS table_name, trip_id FROM yellow_trips_staged
    UNION ALL
    SELECT if(reason_flag = 'Valid', 'stg_taxi_trips_clean', 'stg_taxi_trips_rejected'), trip_id
    FROM yellow_trips_staged
)
SELECT table_name, trip_id, count(*) AS n_records FROM stored GROUP BY ALL HAVING count(*) > 1
