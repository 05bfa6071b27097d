-- The orders once each has been replaced by its winning version from the feed.
WITH winners AS (
    SELECT order_id, customer_id, order_date, total_amount
    FROM order_feed
    WHERE order_id IS NOT NULL
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY received_at DESC, total_amount DESC NULLS LAST,
                 order_date DESC NULLS LAST, customer_id DESC NULLS LAST
    )
)
SELECT *, 'kept' AS status FROM shop_orders ANTI JOIN winners USING (order_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN shop_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN shop_orders USING (order_id)
