SELECT trip_id, total_amount, charges, (total_amount - charges)::DECIMAL(13, 2) AS difference
FROM (
    SELECT trip_id, total_amount, coalesce(list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, airport_fee
    ]), 0)::DECIMAL(12, 2) AS charges
    FROM yellow_trips_clean
)
WHERE total_amount IS DISTINCT FROM charges
