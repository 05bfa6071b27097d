SELECT a AS product_a, b AS product_b, n_orders
FROM shared_orders
WHERE a < b
ORDER BY n_orders DESC, a, b
LIMIT 10
