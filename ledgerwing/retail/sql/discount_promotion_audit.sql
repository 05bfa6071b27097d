WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM promotions p
        WHERE p.product_id = l.product_id AND order_date BETWEEN start_date AND end_date
    ) AS in_promotion
    FROM dated_lines l
)
SELECT category, in_promotion, coalesce(discount, 0) > 0 AS discounted,
       count(*) AS n_lines, sum(line_revenue) AS line_revenue
FROM flagged
GROUP BY ALL
