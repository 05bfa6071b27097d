SELECT date_trunc('month', order_date)::DATE AS month,
       year(order_date)::INT AS year,
       month(order_date)::INT AS month_number,
       strftime(order_date, '%b') AS month_name,
       sum(total_amount) AS total_revenue
FROM shop_orders
GROUP BY ALL
