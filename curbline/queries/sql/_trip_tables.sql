{source}_named AS NOT MATERIALIZED (
    SELECT
        VendorID AS vendor_id,
        {nanos}(tpep_pickup_datetime) AS pickup_datetime,
        {nanos}(tpep_dropoff_datetime) AS dropoff_datetime,
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(RatecodeID), NULL, RatecodeID) AS rate_code_id,
        store_and_fwd_flag,
        PULocationID AS pu_location_id,
        DOLocationID AS do_location_id,
        payment_type,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
        if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
        if(isnan(total_amount), NULL, total_amount) AS total_amount,
        if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
        if(isnan(airport_fee), NULL, airport_fee) AS airport_fee{carried}
    FROM {source}
),
{source}_staged AS NOT MATERIALIZED (
    SELECT
        md5(array_to_string(list_transform([
            vendor_id::VARCHAR,
            pickup_datetime::VARCHAR,
            dropoff_datetime::VARCHAR,
            -- Very small and very large totals print like 1.0E7.
            CASE
                WHEN total_amount = 0 OR abs(total_amount) >= 0.001 AND abs(total_amount) < 1e7
                    THEN total_amount::VARCHAR
                WHEN isinf(total_amount) THEN if(total_amount > 0, 'Infinity', '-Infinity')
                ELSE if(total_amount < 0, '-', '')
                    || regexp_replace(regexp_replace(
                        trim(replace(split_part(abs(total_amount)::VARCHAR, 'e', 1), '.', ''), '0'),
                        '^(.)$', '\10'), '^(.)', '\1.')
                    || 'E' || split_part(printf('%.14e', total_amount), 'e', 2)::INTEGER
            END,
            pu_location_id::VARCHAR,
            do_location_id::VARCHAR,
            store_and_fwd_flag
        ], lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-')) AS trip_id,
        *,
        CASE
            WHEN pickup_datetime IS NULL THEN 'Invalid pickup_datetime'
            WHEN dropoff_datetime IS NULL THEN 'Invalid dropoff_datetime'
            WHEN trip_distance > 0 THEN 'Valid'
            ELSE 'Invalid trip_distance'
        END AS reason_flag
    FROM {source}_named
),
{source}_valid AS NOT MATERIALIZED (
    SELECT * EXCLUDE (reason_flag) REPLACE (
        make_timestamp(pickup_datetime // 1000 - (pickup_datetime % 1000 < 0)::INTEGER)
            AS pickup_datetime,
        make_timestamp(dropoff_datetime // 1000 - (dropoff_datetime % 1000 < 0)::INTEGER)
            AS dropoff_datetime
    )
    FROM {source}_staged
    WHERE reason_flag = 'Valid'
),
-- Going through text rounds a number as it prints.
{source}_clean AS NOT MATERIALIZED (
    SELECT * REPLACE (
        round(passenger_count)::BIGINT AS passenger_count,
        try_cast(trip_distance::VARCHAR AS DECIMAL(10, 4)) AS trip_distance,
        round(rate_code_id)::BIGINT AS rate_code_id,
        payment_type::BIGINT AS payment_type,
        try_cast(fare_amount::VARCHAR AS DECIMAL(10, 2)) AS fare_amount,
        try_cast(extra::VARCHAR AS DECIMAL(10, 2)) AS extra,
        try_cast(mta_tax::VARCHAR AS DECIMAL(10, 2)) AS mta_tax,
        try_cast(tip_amount::VARCHAR AS DECIMAL(10, 2)) AS tip_amount,
        try_cast(tolls_amount::VARCHAR AS DECIMAL(10, 2)) AS tolls_amount,
        try_cast(improvement_surcharge::VARCHAR AS DECIMAL(10, 2)) AS improvement_surcharge,
        try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
        try_cast(congestion_surcharge::VARCHAR AS DECIMAL(10, 2)) AS congestion_surcharge,
        try_cast(airport_fee::VARCHAR AS DECIMAL(10, 2)) AS airport_fee
    )
    FROM {source}_valid
)
