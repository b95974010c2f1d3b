SELECT
    borough,
    payment_type,
    code_label AS payment_label,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS trip_share,
    (sum(tip_amount) FILTER (fare_amount > 0))::DOUBLE
        / (sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL))::DOUBLE AS tip_rate
FROM yellow_trips_clean
LEFT JOIN taxi_zones ON location_id = pu_location_id
LEFT JOIN trip_codes ON code_set = 'payment_type' AND code_value = payment_type
GROUP BY borough, payment_type, code_label
