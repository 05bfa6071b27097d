SELECT region,
       sign(sum(total_amount)) * 0.01
           * ((abs(sum(total_amount) * 200)::HUGEINT + count(total_amount))
              // nullif(2 * count(total_amount), 0)) AS avg_order_total
FROM known_orders
GROUP BY region
