SELECT
    ['zone', 'borough', 'all'][grouping(borough) + grouping(pu_location_id) + 1] AS grain,
    borough,
    pu_location_id,
    count(*) AS trips,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM yellow_trips_clean LEFT JOIN taxi_zones ON location_id = pu_location_id
GROUP BY ROLLUP (borough, pu_location_id) HAVING count(*) > 0
