WITH counts AS (
    SELECT DISTINCT trip_id, list_transform([pickup_datetime, dropoff_datetime], lambda n:
        make_timestamp(CASE
            WHEN n <= 0 OR n >= 10_000_000_000_000_000 THEN n // 1000 - (n % 1000 < 0)::INTEGER
            WHEN n >= 10_000_000_000_000 THEN n
            WHEN n >= 10_000_000_000 THEN n * 1000
            ELSE n * 1_000_000
        END)
    ) AS times
    FROM raw_trips_staged
),
old AS (SELECT * EXCLUDE (trip_id) FROM raw_trips_clean),
new AS (
    SELECT DISTINCT * EXCLUDE (trip_id, times)
        REPLACE (times[1] AS pickup_datetime, times[2] AS dropoff_datetime)
    FROM (FROM raw_trips_clean JOIN counts USING (trip_id))
)
SELECT
    * EXCLUDE (is_new),
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows
FROM (SELECT *, false AS is_new FROM old UNION ALL SELECT *, true FROM new)
GROUP BY ALL HAVING old_rows != new_rows
