SELECT customer_id, count(DISTINCT category) AS num_categories
FROM purchases
GROUP BY ALL
HAVING num_categories > 3
