SELECT region, count(*) AS customer_count FROM customers GROUP BY ALL
