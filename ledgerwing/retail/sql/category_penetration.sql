SELECT category, count(DISTINCT customer_id) AS unique_customers
FROM purchases
GROUP BY ALL
HAVING unique_customers >= 40
