SELECT product_id, product_name FROM products ANTI JOIN order_items USING (product_id)
