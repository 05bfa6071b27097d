SELECT promotion_id,
       sum(list_revenue) FILTER (order_date BETWEEN start_date AND end_date)::DOUBLE
           - avg(list_revenue) FILTER (order_date < start_date) * max(end_date - start_date + 1)
           AS incremental_revenue
FROM dated_lines JOIN promotions USING (product_id)
GROUP BY promotion_id
HAVING bool_or(order_date < start_date) AND bool_or(order_date BETWEEN start_date AND end_date)
