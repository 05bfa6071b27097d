WITH matches AS (
    SELECT *, row_number() OVER (PARTITION BY order_item_id) AS nth_match
    FROM purchases JOIN promotions USING (product_id)
    WHERE order_date BETWEEN start_date AND end_date
)
SELECT customer_id,
       sum(list_revenue) AS total_spent,
       sum(list_revenue) FILTER (nth_match = 1) AS spent_once,
       count(DISTINCT order_id) AS num_promoted_orders,
       sum(list_revenue)::DOUBLE / count(DISTINCT order_id) AS spend_per_order
FROM matches
GROUP BY ALL
