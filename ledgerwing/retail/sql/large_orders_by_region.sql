SELECT region, count(*) FILTER (total_amount > 1500) AS num_large_orders
FROM known_orders
GROUP BY ALL
HAVING num_large_orders > 0
