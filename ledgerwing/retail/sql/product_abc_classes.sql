WITH earned AS (
    SELECT product_id, category, coalesce(sum(quantity * p.unit_price), 0) AS revenue
    FROM products p LEFT JOIN order_items USING (product_id)
    GROUP BY product_id, category
), placed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category, revenue > 0) AS total,
           sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC)
               - sum(revenue) OVER (PARTITION BY category, revenue) AS ahead
    FROM earned
)
SELECT product_id, category, revenue,
       CASE WHEN revenue > 0 THEN ahead::DOUBLE / total::DOUBLE END AS share_ahead,
       CASE WHEN revenue <= 0 THEN 'none' WHEN 100 * ahead < 80 * total THEN 'A'
            WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM placed
