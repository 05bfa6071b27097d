SELECT max(total_amount) AS max_order,
       min(total_amount) AS min_order,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order,
       count(*) FILTER (total_amount > 1500) AS num_large_orders
FROM shop_orders
