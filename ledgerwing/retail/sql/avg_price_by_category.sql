SELECT category,
       sign(sum(unit_price)) * 0.01
           * ((abs(sum(unit_price) * 200)::HUGEINT + count(unit_price))
              // nullif(2 * count(unit_price), 0)) AS avg_unit_price
FROM products
GROUP BY category
