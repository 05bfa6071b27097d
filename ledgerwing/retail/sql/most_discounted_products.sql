SELECT category, product_id, product_name, sum(line_revenue * discount) AS discount_amount
FROM catalog_lines
GROUP BY category, product_id, product_name
QUALIFY discount_amount = max(discount_amount) OVER (PARTITION BY category)
