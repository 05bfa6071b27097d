WITH per_order AS (
    SELECT order_id,
           sum(quantity * p.unit_price::DECIMAL(24, 2)) AS listed,
           sum(quantity * i.unit_price::DECIMAL(24, 2)) AS sold,
           sum(quantity * i.unit_price::DECIMAL(20, 2) * (1 - coalesce(discount, 0.00))) AS net
    FROM order_items i LEFT JOIN products p USING (product_id)
    GROUP BY order_id
)
SELECT date_trunc('month', order_date)::DATE AS month,
       coalesce(sum(listed), 0) AS list_revenue,
       coalesce(sum(sold), 0) - coalesce(sum(listed), 0) AS price_changes,
       coalesce(round(sum(net), 2) - sum(sold), 0) AS discounts,
       coalesce(sum(total_amount), 0) - coalesce(round(sum(net), 2), 0) AS unexplained,
       coalesce(sum(total_amount), 0) AS order_revenue
FROM shop_orders LEFT JOIN per_order USING (order_id)
GROUP BY ALL
