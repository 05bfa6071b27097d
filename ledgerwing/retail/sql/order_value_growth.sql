WITH months AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month,
           (sum(total_amount) * 100)::HUGEINT AS cents, count(total_amount) AS n
    FROM known_orders
    GROUP BY ALL
)
SELECT later.region, later.month,
       later.cents / later.n / 100 AS avg_order_value,
       earlier.cents / earlier.n / 100 AS prev_avg_order_value
FROM months later
JOIN months earlier
  ON earlier.region IS NOT DISTINCT FROM later.region
 AND earlier.month + INTERVAL 1 MONTH = later.month
WHERE later.cents * earlier.n > earlier.cents * later.n
