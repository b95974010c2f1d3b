SELECT
    pickup_date,
    (row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pu_location_id, do_location_id))::INTEGER
        AS place,
    pu_location_id,
    do_location_id,
    origin.zone_name AS pu_zone,
    destination.zone_name AS do_zone,
    trips
FROM (
    SELECT pickup_datetime::DATE AS pickup_date, pu_location_id, do_location_id, count(*) AS trips
    FROM yellow_trips_valid WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
QUALIFY place <= 10
