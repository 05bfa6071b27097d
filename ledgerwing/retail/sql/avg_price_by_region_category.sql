SELECT region, category,
       sign(sum(list_price)) * 0.01
           * ((abs(sum(list_price) * 200)::HUGEINT + count(list_price))
              // nullif(2 * count(list_price), 0)) AS avg_price
FROM purchases
GROUP BY region, category
