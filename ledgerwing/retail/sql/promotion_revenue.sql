SELECT promotion_id, sum(list_revenue) AS promo_revenue
FROM dated_lines JOIN promotions USING (product_id)
WHERE order_date BETWEEN start_date AND end_date
GROUP BY ALL
