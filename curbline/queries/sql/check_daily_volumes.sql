WITH dated AS (
    SELECT
        vendor_id,
        make_timestamp(((pickup_datetime::HUGEINT - (pickup_datetime % 1000 + 1000) % 1000) // 1000)::BIGINT)::DATE AS pickup_date,
        reason_flag
    FROM yellow_trips_staged
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
),
calendar AS (
    SELECT vendor_id, first + unnest(range(day(last_day(first))))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT vendor_id, date_trunc('month', pickup_date)::DATE AS first FROM dated)
)
SELECT
    *,
    median(trips) OVER (PARTITION BY vendor_id, last_day(pickup_date), isodow(pickup_date)) AS usual_trips,
    abs(trips - usual_trips) > greatest(0.15 * usual_trips, 4 * sqrt(usual_trips), 4) AS unusual
FROM (
    SELECT vendor_id, pickup_date, count(*) FILTER (reason_flag = 'Valid') AS trips
    FROM calendar LEFT JOIN dated USING (vendor_id, pickup_date)
    GROUP BY vendor_id, pickup_date
)
