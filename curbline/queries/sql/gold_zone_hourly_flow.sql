SELECT
    location_id,
    date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (leaving) AS pickups,
    count(*) FILTER (NOT leaving) AS dropoffs,
    dropoffs - pickups AS net_inflow
FROM (
    SELECT pu_location_id AS location_id, pickup_datetime AS moment, true AS leaving FROM yellow_trips_valid
    UNION ALL
    SELECT do_location_id, dropoff_datetime, false FROM yellow_trips_valid
)
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
