WITH paid AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, fare_amount FROM yellow_trips_clean
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND fare_amount > 0
),
routes AS (
    SELECT
        pu_location_id,
        do_location_id,
        list(fare_amount ORDER BY fare_amount)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(fare_amount ORDER BY fare_amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3,
        count(*) AS route_trips
    FROM paid GROUP BY pu_location_id, do_location_id
)
SELECT * FROM paid JOIN routes USING (pu_location_id, do_location_id)
WHERE fare_amount < q1 - 3 * (q3 - q1) OR fare_amount > q3 + 3 * (q3 - q1)
