SELECT category,
       sign(sum(discount)) * 0.01
           * ((abs(sum(discount) * 200)::HUGEINT + count(discount))
              // nullif(2 * count(discount), 0)) AS avg_order_disc
FROM catalog_lines
WHERE discount > 0
GROUP BY category
HAVING sum(discount) * 10 > count(*)
