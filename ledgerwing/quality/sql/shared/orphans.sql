-- Every row's non-null foreign key that has no parent.
SELECT * FROM (
    SELECT 'shop_orders', 'customer_id', c.customer_id::VARCHAR
    FROM shop_orders c ANTI JOIN customers p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT 'order_items', 'order_id', c.order_id::VARCHAR
    FROM order_items c ANTI JOIN shop_orders p ON c.order_id = p.order_id
    UNION ALL
    SELECT 'order_items', 'product_id', c.product_id::VARCHAR
    FROM order_items c ANTI JOIN products p ON c.product_id = p.product_id
    UNION ALL
    SELECT 'promotions', 'product_id', c.product_id::VARCHAR
    FROM promotions c ANTI JOIN products p ON c.product_id = p.product_id
    UNION ALL
    SELECT 'flights', 'origin', c.origin::VARCHAR
    FROM flights c ANTI JOIN airports p ON c.origin = p.faa
    UNION ALL
    SELECT 'flights', 'dest', c.dest::VARCHAR
    FROM flights c ANTI JOIN airports p ON c.dest = p.faa
) AS listed(table_name, column_name, key_value)
WHERE key_value IS NOT NULL
