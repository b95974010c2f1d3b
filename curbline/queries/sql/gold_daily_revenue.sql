SELECT *, (sum(revenue) OVER (
    PARTITION BY vendor_id, date_trunc('month', pickup_date) ORDER BY pickup_date
))::DECIMAL(30, 2) AS revenue_to_date
FROM (
    SELECT
        pickup_datetime::DATE AS pickup_date,
        vendor_id,
        count(*) AS trips,
        sum(trip_distance)::DECIMAL(20, 4) AS miles,
        sum(fare_amount)::DECIMAL(20, 2) AS fares,
        sum(tip_amount)::DECIMAL(20, 2) AS tips,
        sum(tolls_amount)::DECIMAL(20, 2) AS tolls,
        sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM yellow_trips_clean GROUP BY ALL
)
