WITH valid AS (SELECT * FROM raw_trips_staged WHERE reason_flag = 'Valid'),
numbers AS (
    SELECT column_name, value, CASE
        WHEN column_name IN ('passenger_count', 'rate_code_id') THEN round(value)
        WHEN column_name = 'trip_distance' THEN value::VARCHAR::DECIMAL(10, 4)::VARCHAR::DOUBLE
        ELSE value::VARCHAR::DECIMAL(10, 2)::VARCHAR::DOUBLE
    END AS rounded
    FROM valid UNPIVOT (value FOR column_name IN (
        passenger_count, rate_code_id, trip_distance, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    ))
),
effects AS (
    SELECT column_name, value <> rounded AS changed, value <> 0 AND rounded = 0 AS zeroed FROM numbers
    UNION ALL
    SELECT column_name, value % 1000 <> 0, value BETWEEN 1 AND 999
    FROM valid UNPIVOT (value FOR column_name IN (pickup_datetime, dropoff_datetime))
),
names AS (
    SELECT unnest([
        'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'rate_code_id',
        'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'
    ]) AS column_name
)
SELECT
    column_name,
    count(changed) AS n_values,
    count(*) FILTER (changed) AS n_changed,
    count(*) FILTER (zeroed) AS n_zeroed
FROM names LEFT JOIN effects USING (column_name)
GROUP BY column_name
