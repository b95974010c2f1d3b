WITH rejected AS (
    SELECT DISTINCT trip_id, reason_flag, received_at, delivery_id
    FROM trip_feed_staged WHERE reason_flag != 'Valid'
),
mends AS (
    SELECT trip_id, min(delivery_id) AS mended_by, received_at AS mended_at
    FROM trip_feed_staged WHERE reason_flag = 'Valid' GROUP BY ALL
)
SELECT
    rejected.*,
    mended_by,
    mended_at,
    (epoch_us(mended_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM rejected ASOF LEFT JOIN mends ON rejected.trip_id = mends.trip_id AND received_at <= mended_at
