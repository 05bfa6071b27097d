SELECT category, region, sum(list_revenue) AS total_revenue
FROM purchases
WHERE order_date >= DATE '2025-06-30'
GROUP BY ALL
HAVING total_revenue > 1000
