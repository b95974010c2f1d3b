SELECT pu_location_id, window_start, borough, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT
        pu_location_id,
        total_amount,
        time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM yellow_trips_clean
)
LEFT JOIN taxi_zones ON location_id = pu_location_id
GROUP BY ALL
