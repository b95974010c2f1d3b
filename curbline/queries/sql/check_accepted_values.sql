SELECT 'vendor_id' AS column_name, vendor_id::VARCHAR AS value, count(*) AS n_records
FROM yellow_trips_staged WHERE vendor_id NOT IN (1, 2) GROUP BY ALL
UNION ALL
SELECT 'payment_type', payment_type::VARCHAR, count(*)
FROM yellow_trips_staged WHERE payment_type NOT IN (1, 2, 3, 4) GROUP BY ALL
UNION ALL
SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*)
FROM yellow_trips_staged WHERE store_and_fwd_flag NOT IN ('Y', 'N') GROUP BY ALL
