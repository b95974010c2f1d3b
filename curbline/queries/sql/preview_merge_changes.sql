SELECT
    trip_id,
    delivery_id,
    stored_rows,
    CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END
        AS change_type,
    changed_columns
FROM (
    SELECT d.trip_id, d.delivery_id, count(s.trip_id) AS stored_rows, if(stored_rows = 0, '', concat_ws(
        ',',
        if(bool_or(s.passenger_count IS DISTINCT FROM d.passenger_count), 'passenger_count', NULL),
        if(bool_or(s.trip_distance IS DISTINCT FROM d.trip_distance), 'trip_distance', NULL),
        if(bool_or(s.rate_code_id IS DISTINCT FROM d.rate_code_id), 'rate_code_id', NULL),
        if(bool_or(s.store_and_fwd_flag IS DISTINCT FROM d.store_and_fwd_flag), 'store_and_fwd_flag', NULL),
        if(bool_or(s.payment_type IS DISTINCT FROM d.payment_type), 'payment_type', NULL),
        if(bool_or(s.fare_amount IS DISTINCT FROM d.fare_amount), 'fare_amount', NULL),
        if(bool_or(s.extra IS DISTINCT FROM d.extra), 'extra', NULL),
        if(bool_or(s.mta_tax IS DISTINCT FROM d.mta_tax), 'mta_tax', NULL),
        if(bool_or(s.tip_amount IS DISTINCT FROM d.tip_amount), 'tip_amount', NULL),
        if(bool_or(s.tolls_amount IS DISTINCT FROM d.tolls_amount), 'tolls_amount', NULL),
        if(bool_or(s.improvement_surcharge IS DISTINCT FROM d.improvement_surcharge), 'improvement_surcharge', NULL),
        if(bool_or(s.congestion_surcharge IS DISTINCT FROM d.congestion_surcharge), 'congestion_surcharge', NULL),
        if(bool_or(s.airport_fee IS DISTINCT FROM d.airport_fee), 'airport_fee', NULL)
    )) AS changed_columns
    FROM latest_deliveries AS d LEFT JOIN yellow_trips_staged AS s ON s.trip_id = d.trip_id
    GROUP BY d.trip_id, d.delivery_id
)
