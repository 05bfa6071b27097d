WITH buyers AS (
    SELECT customer_id,
           (DATE '2025-12-31' - max(order_date))::INT AS recency_days,
           count(*) AS frequency,
           coalesce(sum(total_amount), 0) AS monetary
    FROM known_orders
    WHERE order_date <= DATE '2025-12-31'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
