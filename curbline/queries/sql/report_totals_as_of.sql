WITH standing AS (
    SELECT as_of_date, delivery_id
    FROM (SELECT DISTINCT received_at::DATE AS as_of_date FROM trip_feed)
    JOIN trip_feed_staged ON received_at::DATE <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, trip_id ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)
SELECT
    as_of_date,
    pickup_datetime::DATE AS pickup_date,
    count(*) AS trips,
    sum(trip_distance)::DECIMAL(20, 4) AS miles,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM standing JOIN (SELECT DISTINCT * FROM trip_feed_clean) USING (delivery_id)
GROUP BY ALL
