SELECT vendor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT
        VendorID AS vendor_id,
        lag(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) AS gap_start,
        tpep_pickup_datetime AS gap_end
    FROM yellow_trips WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
