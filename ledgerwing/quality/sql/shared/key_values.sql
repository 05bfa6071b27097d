-- Every row's value in a column that should identify it.
SELECT * FROM (
    SELECT 'customers', 'customer_id', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'products', 'product_id', product_id::VARCHAR FROM products
    UNION ALL SELECT 'shop_orders', 'order_id', order_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_item_id', order_item_id::VARCHAR FROM order_items
    UNION ALL SELECT 'promotions', 'promotion_id', promotion_id::VARCHAR FROM promotions
    UNION ALL SELECT 'order_feed', 'order_id', order_id::VARCHAR FROM order_feed
    UNION ALL SELECT 'airports', 'faa', faa::VARCHAR FROM airports
) AS listed(table_name, column_name, key_value)
