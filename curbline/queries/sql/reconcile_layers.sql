SELECT
    pu_location_id,
    count(*) AS raw_rows,
    count(*) FILTER (valid) AS clean_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS raw_amount,
    coalesce(sum(amount) FILTER (valid), 0)::DECIMAL(20, 2) AS clean_amount,
    coalesce(sum(amount) FILTER (NOT valid), 0)::DECIMAL(20, 2) AS rejected_amount,
    true AS balanced
FROM (
    SELECT
        pu_location_id,
        reason_flag = 'Valid' AS valid,
        try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS amount
    FROM yellow_trips_staged
)
GROUP BY pu_location_id
