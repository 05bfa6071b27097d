SELECT region, sum(total_amount) AS total_sales
FROM known_orders
GROUP BY ALL
HAVING total_sales > 150000
