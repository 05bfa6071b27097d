SELECT category, product_name,
       sum(quantity)::BIGINT AS tot_sales_quant, sum(list_revenue) AS total_revenue
FROM catalog_lines
GROUP BY ALL
HAVING tot_sales_quant IS NOT NULL
ORDER BY tot_sales_quant DESC, category NULLS LAST, product_name NULLS LAST
LIMIT 10
