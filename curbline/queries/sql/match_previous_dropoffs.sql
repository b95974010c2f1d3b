WITH pickups AS (
    SELECT trip_id, vendor_id, pu_location_id, pickup_datetime FROM yellow_trips_clean
),
dropoffs AS (
    SELECT
        vendor_id,
        do_location_id,
        max(trip_id) AS previous_trip_id,
        dropoff_datetime AS previous_dropoff
    FROM yellow_trips_clean WHERE dropoff_datetime > pickup_datetime GROUP BY ALL
),
matched AS (
    SELECT
        pickups.*,
        previous_trip_id,
        previous_dropoff,
        epoch_us(pickup_datetime) - epoch_us(previous_dropoff) AS idle,
        idle <= 3600000000 AS is_recent
    FROM pickups ASOF LEFT JOIN dropoffs
        ON pickups.vendor_id = dropoffs.vendor_id AND pu_location_id = do_location_id
        AND pickup_datetime >= previous_dropoff
)
SELECT
    trip_id,
    vendor_id,
    pu_location_id,
    pickup_datetime,
    if(is_recent, previous_trip_id, NULL) AS previous_trip_id,
    if(is_recent, previous_dropoff, NULL) AS previous_dropoff,
    if(is_recent, idle // 1000000, NULL) AS idle_seconds
FROM matched
