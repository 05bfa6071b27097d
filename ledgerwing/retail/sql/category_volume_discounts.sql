SELECT category,
       sum(quantity)::BIGINT AS total_items_sold,
       sign(sum(discount)) * 0.00001
           * ((abs(sum(discount) * 200000)::HUGEINT + count(discount))
              // nullif(2 * count(discount), 0)) AS avg_discount,
       coalesce(sum(quantity), 0) >= 500 AS high_volume
FROM catalog_lines
GROUP BY category
