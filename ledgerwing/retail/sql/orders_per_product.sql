SELECT product_id, count(DISTINCT order_id) AS n_orders FROM order_items GROUP BY ALL
