WITH trips AS (
    SELECT *, pickup_datetime::DATE AS day, dropoff_datetime > pickup_datetime AS is_forward
    FROM yellow_trips_valid LEFT JOIN taxi_zones ON location_id = pu_location_id
),
routed AS (FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
stored (table_name, size) AS (
    SELECT unnest(['yellow_taxi_trips_raw', 'stg_taxi_trips']), 1 FROM yellow_trips
    UNION ALL
    SELECT unnest(['stg_taxi_trips_clean', 'silver_enriched_trips']), 1 FROM trips
    UNION ALL
    SELECT 'stg_taxi_trips_rejected', 1 FROM yellow_trips_staged WHERE reason_flag != 'Valid'
    UNION ALL
    SELECT 'gold_daily_revenue', count(*) FROM trips GROUP BY day, vendor_id
    UNION ALL
    SELECT 'gold_peak_fleet', count(*) FROM trips WHERE is_forward GROUP BY day, vendor_id
    UNION ALL
    SELECT 'gold_payment_mix', count(*) FROM trips GROUP BY borough, payment_type
    UNION ALL
    SELECT 'gold_revenue_rollup', count(*) FROM trips
    GROUP BY ROLLUP (borough, pu_location_id) HAVING count(*) > 0
    UNION ALL
    SELECT 'gold_route_stats', count(*) FROM routed WHERE is_forward
    GROUP BY pu_location_id, do_location_id
    UNION ALL
    SELECT 'gold_top_routes', count(*) FROM routed GROUP BY day, pu_location_id, do_location_id
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC) <= 10
    UNION ALL
    SELECT 'gold_zone_weekly_trend', count(*) FROM trips WHERE pu_location_id IS NOT NULL
    GROUP BY pu_location_id, day
    UNION ALL
    SELECT 'gold_zone_hourly_flow', sum(pickups)
    FROM (
        SELECT pu_location_id AS place, pickup_datetime AS moment, 1 AS pickups FROM trips
        UNION ALL
        SELECT do_location_id, dropoff_datetime, 0 FROM trips
    )
    WHERE place IS NOT NULL GROUP BY place, moment::DATE, hour(moment)
),
tables (table_name) AS (
    SELECT unnest([
        'yellow_taxi_trips_raw', 'stg_taxi_trips', 'stg_taxi_trips_clean',
        'stg_taxi_trips_rejected', 'silver_enriched_trips', 'gold_daily_revenue',
        'gold_peak_fleet', 'gold_payment_mix', 'gold_revenue_rollup', 'gold_route_stats',
        'gold_top_routes', 'gold_zone_weekly_trend', 'gold_zone_hourly_flow'
    ])
)
SELECT table_name, count(size) AS n_rows, coalesce(sum(size), 0)::BIGINT AS n_trips
FROM tables LEFT JOIN stored USING (table_name)
GROUP BY table_name
