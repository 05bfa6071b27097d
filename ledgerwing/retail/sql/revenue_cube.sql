SELECT grouping(region, category, month)::INT AS level, region, category, month,
       count(DISTINCT order_id) AS n_orders,
       sum(quantity)::BIGINT AS units,
       sum(list_revenue) AS list_revenue,
       sum(line_revenue) AS line_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM purchases)
GROUP BY CUBE (region, category, month)
HAVING n_orders > 0
