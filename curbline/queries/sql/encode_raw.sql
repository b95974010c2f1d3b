SELECT * REPLACE (
    epoch_ns(tpep_pickup_datetime) AS tpep_pickup_datetime,
    epoch_ns(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
    if(isnan(extra), NULL, extra) AS extra,
    if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
    if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
    if(isnan(Airport_fee), NULL, Airport_fee) AS Airport_fee
)
FROM yellow_trips_next
