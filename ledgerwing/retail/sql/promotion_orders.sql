SELECT order_item_id, promotion_id, customer_id, total_amount
FROM order_items JOIN known_orders USING (order_id) JOIN promotions USING (product_id)
WHERE order_date BETWEEN start_date AND end_date
