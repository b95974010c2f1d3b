WITH last_of_hour AS (
    SELECT trip_id, delivery_id, received_at, reason_flag, received_at + INTERVAL 24 HOUR AS due_at
    FROM trip_feed_staged
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, date_trunc('hour', received_at)
        ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)
SELECT * FROM last_of_hour AS rejected
WHERE reason_flag != 'Valid'
    AND date_trunc('hour', due_at) + INTERVAL 1 HOUR
        < (SELECT date_trunc('millisecond', max(received_at)) - INTERVAL 72 HOUR FROM trip_feed)
    AND NOT EXISTS (
        FROM trip_feed_staged AS mend
        WHERE mend.trip_id = rejected.trip_id AND mend.reason_flag = 'Valid'
            AND mend.received_at > rejected.received_at AND mend.received_at <= rejected.due_at
    )
