SELECT order_item_id, order_id, order_date, customer_id, region, l.product_id, category, quantity,
       count(promotion_id) OVER (PARTITION BY order_item_id) AS n_promotions, promotion_id,
       quantity * p.unit_price::DECIMAL(28, 2) AS list_revenue,
       quantity * l.unit_price::DECIMAL(28, 2) AS line_revenue,
       line_revenue * (1 - coalesce(discount, 0)) AS net_revenue
FROM order_items l
JOIN products p ON p.product_id = l.product_id
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
LEFT JOIN promotions m ON m.product_id = l.product_id AND order_date BETWEEN start_date AND end_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_item_id ORDER BY discount_percent DESC NULLS LAST, promotion_id
)
