SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
       coalesce(sum(total_amount), 0) AS total_revenue
FROM merged_orders
GROUP BY ALL
