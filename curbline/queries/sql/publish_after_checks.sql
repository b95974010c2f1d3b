WITH staged AS (
    SELECT 'yellow_trips' AS source_name, reason_flag FROM yellow_trips_staged
    UNION ALL
    SELECT 'raw_trips', reason_flag FROM raw_trips_staged
),
clean AS (
    SELECT 'yellow_trips' AS source_name, * FROM yellow_trips_valid
    UNION ALL
    SELECT 'raw_trips', * FROM raw_trips_valid
),
judged AS (
    SELECT source_name, 'invalid_trip' AS check_name, reason_flag != 'Valid' AS fails FROM staged
    UNION ALL
    SELECT source_name, 'ancient_pickup', year(pickup_datetime) < 2000 FROM clean
    UNION ALL
    SELECT source_name, 'unknown_zone', pu_location_id IS DISTINCT FROM pickup.location_id
        OR do_location_id IS DISTINCT FROM dropoff.location_id
    FROM clean
    LEFT JOIN taxi_zones AS pickup ON pickup.location_id = pu_location_id
    LEFT JOIN taxi_zones AS dropoff ON dropoff.location_id = do_location_id
),
-- The limits are in thousandths.
outcomes AS (
    SELECT
        place,
        source_name,
        check_name,
        count(fails) AS rows_checked,
        count(*) FILTER (fails) AS failures,
        CASE
            WHEN failures * 1000 > error_above * rows_checked THEN 'error'
            WHEN failures * 1000 > warn_above * rows_checked THEN 'warn'
            ELSE 'pass'
        END AS status
    FROM (VALUES (1, 'yellow_trips'), (2, 'raw_trips')) AS offers (place, source_name)
    CROSS JOIN (
        VALUES ('invalid_trip', 10, 100), ('unknown_zone', 10, 100), ('ancient_pickup', 0, 1)
    ) AS checks (check_name, warn_above, error_above)
    LEFT JOIN judged USING (source_name, check_name)
    GROUP BY place, source_name, check_name, warn_above, error_above
),
decided AS (
    SELECT *, bool_and(status != 'error') OVER (PARTITION BY place) AS published FROM outcomes
)
SELECT * EXCLUDE (place), coalesce((
    SELECT arg_max(rows_checked, place) FROM decided AS earlier
    WHERE earlier.place <= decided.place AND published AND check_name = 'unknown_zone'
), 0) AS published_rows
FROM decided
