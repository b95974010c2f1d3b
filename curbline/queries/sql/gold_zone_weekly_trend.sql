WITH days AS (
    SELECT pu_location_id, pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM yellow_trips_valid WHERE pu_location_id IS NOT NULL GROUP BY ALL
)
SELECT *, (trips - trips_week_ago) / nullif(trips_week_ago, 0) AS growth
FROM (
    SELECT
        today.pu_location_id,
        today.pickup_date,
        today.trips,
        (sum(earlier.trips) FILTER (today.pickup_date - earlier.pickup_date < 7))::BIGINT AS trips_7d,
        coalesce(max(earlier.trips) FILTER (today.pickup_date - earlier.pickup_date = 7), 0) AS trips_week_ago
    FROM days AS today JOIN days AS earlier
        ON earlier.pu_location_id = today.pu_location_id
        AND today.pickup_date - earlier.pickup_date BETWEEN 0 AND 7
    GROUP BY ALL
)
