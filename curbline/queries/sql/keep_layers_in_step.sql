WITH appended AS (
    FROM yellow_trips_staged
    UNION ALL
    FROM yellow_trips_next_staged WHERE trip_id NOT IN (SELECT trip_id FROM yellow_trips_staged)
),
steps AS (
    SELECT 'load' AS step, * FROM yellow_trips_staged
    UNION ALL
    SELECT 'append', * FROM appended
    UNION ALL
    SELECT 'merge', * FROM appended WHERE trip_id NOT IN (SELECT trip_id FROM latest_deliveries)
    UNION ALL
    SELECT 'merge', * EXCLUDE (delivery_id, batch_id, received_at) FROM latest_deliveries
),
judged AS (
    SELECT
        *,
        reason_flag = 'Valid' AS is_valid,
        greatest(
            abs(fare_amount), abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount),
            abs(improvement_surcharge), abs(total_amount), abs(congestion_surcharge),
            abs(airport_fee), 0
        ) < 99999999.995::DOUBLE
            AND trip_distance < 999999.99995::DOUBLE
            AND greatest(abs(passenger_count), abs(rate_code_id), 0) < 2 ** 63 AS fits
    FROM steps
)
SELECT
    step,
    make_timestamp(pickup_datetime // 1000 - (pickup_datetime % 1000 < 0)::INTEGER)::DATE
        AS pickup_date,
    count(*) AS staged_rows,
    count(*) FILTER (is_valid AND fits) AS clean_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_valid AND NOT fits) AS quarantined_rows,
    coalesce(
        sum(try_cast(total_amount::VARCHAR AS DECIMAL(10, 2))) FILTER (is_valid AND fits), 0
    )::DECIMAL(20, 2) AS clean_amount
FROM judged
GROUP BY ALL
