SELECT
    passenger_count,
    rate_code_id,
    round(passenger_count)::BIGINT AS whole_passenger_count,
    round(rate_code_id)::BIGINT AS whole_rate_code_id
FROM raw_trips_staged
