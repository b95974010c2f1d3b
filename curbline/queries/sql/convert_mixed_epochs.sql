SELECT
    pickup_raw,
    pickup_scale,
    make_timestamp(CASE pickup_scale
        WHEN 9 THEN pickup_raw // 1000 - (pickup_raw % 1000 < 0)::INTEGER
        ELSE pickup_raw * (10 ** (6 - pickup_scale))::BIGINT
    END) AS pickup_datetime,
    dropoff_raw,
    dropoff_scale,
    make_timestamp(CASE dropoff_scale
        WHEN 9 THEN dropoff_raw // 1000 - (dropoff_raw % 1000 < 0)::INTEGER
        ELSE dropoff_raw * (10 ** (6 - dropoff_scale))::BIGINT
    END) AS dropoff_datetime
FROM (
    SELECT
        tpep_pickup_datetime AS pickup_raw,
        tpep_dropoff_datetime AS dropoff_raw,
        CASE
            WHEN pickup_raw <= 0 OR pickup_raw >= 10_000_000_000_000_000 THEN 9
            WHEN pickup_raw >= 10_000_000_000_000 THEN 6
            WHEN pickup_raw >= 10_000_000_000 THEN 3
            WHEN pickup_raw > 0 THEN 0
        END AS pickup_scale,
        CASE
            WHEN dropoff_raw <= 0 OR dropoff_raw >= 10_000_000_000_000_000 THEN 9
            WHEN dropoff_raw >= 10_000_000_000_000 THEN 6
            WHEN dropoff_raw >= 10_000_000_000 THEN 3
            WHEN dropoff_raw > 0 THEN 0
        END AS dropoff_scale
    FROM raw_trips
)
