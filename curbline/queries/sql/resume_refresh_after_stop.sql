SELECT table_name, make_timestamp(pickup_datetime // 1000)::DATE AS pickup_date, count(*) AS n_rows
FROM (
    SELECT pickup_datetime, unnest([
        'yellow_taxi_trips_raw',
        'stg_taxi_trips',
        if(reason_flag = 'Valid', 'stg_taxi_trips_clean', 'stg_taxi_trips_rejected')
    ]) AS table_name
    FROM yellow_trips_staged
)
GROUP BY ALL
