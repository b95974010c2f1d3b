SELECT
    trip_id,
    dropoff_datetime < pickup_datetime AS ends_before_start,
    coalesce(fare_amount < 0, false) AS negative_fare,
    coalesce(passenger_count <= 0, false) AS no_passengers,
    pickup_datetime < '2023-01-01' OR pickup_datetime >= '2023-02-01' AS outside_month
FROM yellow_trips_valid
WHERE ends_before_start OR negative_fare OR no_passengers OR outside_month
