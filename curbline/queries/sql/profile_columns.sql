WITH numbers AS (
    FROM (SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
          FROM yellow_trips)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
times AS (
    FROM (SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
figures AS (
    SELECT
        column_name,
        count(value) AS n_values,
        count(*) FILTER (isnan(value)) AS n_nan,
        count(DISTINCT if(isnan(value), NULL, value)) AS n_distinct,
        min(if(isnan(value), NULL, value)) AS min_number,
        max(if(isnan(value), NULL, value)) AS max_number
    FROM numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        column_name,
        count(value) AS n_values,
        count(DISTINCT value) AS n_distinct,
        min(value) AS min_time,
        max(value) AS max_time
    FROM times GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'store_and_fwd_flag' AS column_name,
        count(store_and_fwd_flag) AS n_values,
        count(DISTINCT store_and_fwd_flag) AS n_distinct,
        max(length(store_and_fwd_flag))::INTEGER AS max_length
    FROM yellow_trips
)
SELECT
    column_name,
    (SELECT count(*) FROM yellow_trips) AS n_rows,
    (SELECT count(*) FROM yellow_trips) - coalesce(n_values, 0) AS n_null,
    coalesce(n_nan, 0) AS n_nan,
    coalesce(n_distinct, 0) AS n_distinct,
    min_number, max_number, min_time, max_time, max_length
FROM (SELECT column_name FROM (DESCRIBE yellow_trips)) LEFT JOIN figures USING (column_name)
