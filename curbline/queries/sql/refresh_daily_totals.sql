WITH merged AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM yellow_trips_staged
    WHERE trip_id NOT IN (SELECT trip_id FROM latest_deliveries)
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, received_at) FROM latest_deliveries
),
totals AS (
    SELECT
        make_timestamp(pickup_datetime // 1000)::DATE AS pickup_date,
        pu_location_id,
        count(*) AS trips,
        sum(total_amount::VARCHAR::DECIMAL(10, 2))::DECIMAL(20, 2) AS total_amount
    FROM merged WHERE reason_flag = 'Valid' GROUP BY pickup_date, pu_location_id
)
SELECT *, EXISTS (
    FROM trip_feed
    WHERE tpep_pickup_datetime::DATE = pickup_date AND PULocationID IS NOT DISTINCT FROM pu_location_id
) AS touched
FROM totals
