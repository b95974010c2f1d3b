WITH outcome AS (
    SELECT count(*) > 0 AS rebuild_failed FROM yellow_trips_next_valid
    WHERE NOT (coalesce(greatest(
        abs(fare_amount), abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount),
        abs(improvement_surcharge), abs(total_amount), abs(congestion_surcharge),
        abs(airport_fee)
    ), 0) < 99999999.995::DOUBLE AND trip_distance < 999999.99995::DOUBLE)
),
stored AS (
    SELECT pickup_datetime, total_amount FROM yellow_trips_clean WHERE (FROM outcome)
    UNION ALL
    SELECT pickup_datetime, total_amount FROM yellow_trips_next_clean WHERE NOT (FROM outcome)
)
SELECT
    pickup_datetime::DATE AS pickup_date,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_amount,
    (FROM outcome) AS rebuild_failed
FROM stored GROUP BY pickup_date
