SELECT
    batch_id,
    vendor_id,
    declared_rows,
    coalesce(received, 0) AS rows_received,
    coalesce(delivered, 0) AS deliveries,
    CASE
        WHEN feed_batches.batch_id IS NULL THEN 'no_notice'
        WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN deliveries = declared_rows THEN 'complete'
        WHEN deliveries < declared_rows THEN 'short'
        ELSE 'over'
    END AS status
FROM feed_batches FULL JOIN (
    SELECT batch_id, count(*) AS received, count(DISTINCT delivery_id) AS delivered
    FROM trip_feed GROUP BY batch_id
) USING (batch_id)
