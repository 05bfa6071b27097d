SELECT customer_id, sum(list_revenue) AS total_spent
FROM purchases JOIN promotions USING (product_id)
WHERE order_date BETWEEN start_date AND end_date
GROUP BY ALL
HAVING total_spent IS NOT NULL
ORDER BY total_spent DESC, customer_id
LIMIT 5
