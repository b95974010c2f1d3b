SELECT
    trip_id,
    count(*) AS n_rows,
    count(DISTINCT trip) AS n_versions,
    count(*) FILTER (reason_flag = 'Valid') AS n_valid,
    concat_ws(
        ',',
        if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
        if(count(DISTINCT [trip_distance]) > 1, 'trip_distance', NULL),
        if(count(DISTINCT [rate_code_id]) > 1, 'rate_code_id', NULL),
        if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
        if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
        if(count(DISTINCT [extra]) > 1, 'extra', NULL),
        if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
        if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
        if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
        if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
        if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
        if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL)
    ) AS differing_columns
FROM yellow_trips_staged AS trip
GROUP BY trip_id HAVING count(*) > 1
