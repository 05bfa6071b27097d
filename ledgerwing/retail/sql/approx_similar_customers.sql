WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY customer_id) AS n
    FROM purchases
    GROUP BY customer_id, product_id
    QUALIFY n >= 5
)
SELECT x.customer_id AS customer_a, y.customer_id AS customer_b, count(*) AS shared_products,
       count(*) / (x.n + y.n - count(*)) AS similarity
FROM bought x JOIN bought y USING (product_id)
WHERE x.customer_id < y.customer_id
GROUP BY x.customer_id, y.customer_id, x.n, y.n
HAVING 5 * count(*) >= 2 * (x.n + y.n - count(*))
