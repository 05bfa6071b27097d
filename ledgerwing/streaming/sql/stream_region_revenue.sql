SELECT region, date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
       count(*) FILTER (total_amount > 1500) AS num_large_orders, sum(total_amount) AS total_revenue
FROM known_orders
GROUP BY ALL
