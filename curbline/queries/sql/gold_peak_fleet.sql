WITH driven AS (SELECT * FROM yellow_trips_valid WHERE dropoff_datetime > pickup_datetime),
changes AS (
    SELECT vendor_id, pickup_datetime AS moment, 1 AS change FROM driven
    UNION ALL
    SELECT vendor_id, dropoff_datetime, -1 FROM driven
),
at_pickups AS (
    SELECT vendor_id, moment, sum(change) OVER (PARTITION BY vendor_id ORDER BY moment) AS under_way
    FROM changes QUALIFY change = 1
)
SELECT
    vendor_id,
    moment::DATE AS pickup_date,
    count(*) AS trips,
    max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM at_pickups GROUP BY vendor_id, pickup_date
