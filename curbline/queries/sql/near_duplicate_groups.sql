WITH RECURSIVE points AS (
    SELECT DISTINCT
        trip_id,
        (vendor_id, pu_location_id, do_location_id, total_amount) AS block,
        epoch_us(pickup_datetime) AS pickup,
        epoch_us(dropoff_datetime) AS dropoff
    FROM yellow_trips_valid
),
links AS MATERIALIZED (
    SELECT a.trip_id AS a, b.trip_id AS b
    FROM points AS a JOIN points AS b ON a.block IS NOT DISTINCT FROM b.block
    WHERE a.trip_id <> b.trip_id
        AND abs(a.pickup - b.pickup) <= 5000000 AND abs(a.dropoff - b.dropoff) <= 5000000
),
reached(trip_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT trip_id, b FROM reached JOIN links ON other = a
)
SELECT trip_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY trip_id
