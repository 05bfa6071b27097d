SELECT customer_id,
       sign(sum(total_amount)) * 0.01
           * ((abs(sum(total_amount) * 200)::HUGEINT + count(total_amount))
              // nullif(2 * count(total_amount), 0)) AS avg_value
FROM known_orders
GROUP BY customer_id
HAVING sum(total_amount) * (SELECT count(total_amount) FROM shop_orders)
     > count(total_amount) * (SELECT sum(total_amount) FROM shop_orders)
ORDER BY (sum(total_amount) * 100)::HUGEINT / count(total_amount) DESC, customer_id
LIMIT 5
