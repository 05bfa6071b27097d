WITH sold AS (
    SELECT product_id, category,
           sum(line_revenue) FILTER (discount > 0) AS sales, sum(line_revenue) AS all_sales
    FROM catalog_lines
    GROUP BY ALL
), means AS (
    SELECT category,
           sign(sum(all_sales)) * 0.01
               * ((abs(sum(all_sales) * 200)::HUGEINT + count(all_sales))
                  // nullif(2 * count(all_sales), 0)) AS avg_sales
    FROM sold
    GROUP BY category
)
SELECT product_id, category, sales, avg_sales
FROM sold JOIN means USING (category)
WHERE sales < avg_sales
