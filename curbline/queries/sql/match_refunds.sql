SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS n_refunds,
    count(*) FILTER (total_amount > 0) AS n_charges,
    greatest(n_refunds - n_charges, 0) AS n_unmatched
FROM yellow_trips_clean
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, amount
HAVING n_refunds > 0
