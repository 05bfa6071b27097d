SELECT customer_id, day AS qualified_on, count(*) AS num_orders
FROM (SELECT DISTINCT customer_id, order_date AS day FROM known_orders)
JOIN known_orders USING (customer_id)
WHERE order_date BETWEEN day - INTERVAL 6 MONTH AND day
GROUP BY customer_id, day
HAVING num_orders > 2
QUALIFY day = min(day) OVER (PARTITION BY customer_id)
