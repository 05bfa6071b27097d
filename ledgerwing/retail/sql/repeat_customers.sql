SELECT customer_id, count(*) AS num_orders
FROM known_orders
WHERE order_date >= DATE '2025-06-30'
GROUP BY ALL
HAVING num_orders > 2
