WITH members AS (
    SELECT customer_id, signup_date, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM customers
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active,
           coalesce(sum(total_amount), 0) AS revenue
    FROM members JOIN shop_orders USING (customer_id)
    WHERE order_date >= signup_date
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active AS active_customers,
       (20000 * active + cohort_size) // nullif(2 * cohort_size, 0) * 0.01 AS percent_active,
       revenue
FROM activity
