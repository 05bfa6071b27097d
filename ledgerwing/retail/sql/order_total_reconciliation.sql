WITH totals AS (
    SELECT order_id, total_amount, count(order_item_id) AS n_lines,
           CASE WHEN count(*) = count(net) THEN round(sum(net), 2) END AS lines_total
    FROM shop_orders
    LEFT JOIN (
        SELECT *, quantity * unit_price::DECIMAL(20, 2) * (1 - coalesce(discount, 0.00)) AS net
        FROM order_items
    ) USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN n_lines = 0 THEN 'no_lines'
            WHEN total_amount IS NULL OR lines_total IS NULL THEN 'incomplete'
            WHEN abs(total_amount - lines_total) > 0.01 THEN 'mismatch' END AS problem,
       n_lines, total_amount, lines_total, total_amount - lines_total AS difference
FROM totals
WHERE problem IS NOT NULL
