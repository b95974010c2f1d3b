WITH both_loads AS (
    SELECT false AS is_new, * FROM raw_trips_staged UNION ALL SELECT true, * FROM yellow_trips_staged
),
names AS (
    SELECT [
        'vendor_id', 'passenger_count', 'rate_code_id', 'store_and_fwd_flag', 'pu_location_id',
        'do_location_id', 'payment_type', 'fare_amount'
    ] AS listed
),
-- Adding zero makes -0.0 print as 0.0.
cells AS (
    SELECT is_new, unnest((FROM names)) AS column_name, unnest([
        vendor_id::VARCHAR, (passenger_count + 0)::VARCHAR, (rate_code_id + 0)::VARCHAR,
        store_and_fwd_flag, pu_location_id::VARCHAR, do_location_id::VARCHAR,
        payment_type::VARCHAR, (floor(fare_amount) + 0)::VARCHAR
    ]) AS class
    FROM both_loads
),
classes AS (
    SELECT
        column_name,
        count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM raw_trips) AS old_share,
        count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM yellow_trips) AS new_share,
        bool_and(is_new) AS only_new,
        bool_and(NOT is_new) AS only_old
    FROM cells GROUP BY column_name, class
)
SELECT
    column_name,
    sum(abs(old_share - new_share)) / 2 AS distance,
    count(*) FILTER (only_new) AS n_new_classes,
    count(*) FILTER (only_old) AS n_lost_classes
FROM (SELECT unnest(listed) AS column_name FROM names) LEFT JOIN classes USING (column_name)
GROUP BY column_name
