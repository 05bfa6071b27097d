-- A period starts where no promotion covers the day before, and ends where none covers the next.
WITH usable AS (
    SELECT * FROM promotions SEMI JOIN products USING (product_id) WHERE start_date <= end_date
), starts AS (
    SELECT product_id, start_date FROM usable p
    WHERE NOT EXISTS (
        SELECT 1 FROM usable q
        WHERE q.product_id = p.product_id AND p.start_date - 1 BETWEEN q.start_date AND q.end_date
    )
), ends AS (
    SELECT product_id, end_date FROM usable p
    WHERE NOT EXISTS (
        SELECT 1 FROM usable q
        WHERE q.product_id = p.product_id AND p.end_date + 1 BETWEEN q.start_date AND q.end_date
    )
), periods AS (
    SELECT product_id, start_date AS period_start, min(end_date) AS period_end
    FROM starts JOIN ends USING (product_id)
    WHERE end_date >= start_date
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM usable u
        WHERE u.product_id = p.product_id AND start_date BETWEEN period_start AND period_end)
           AS n_promotions,
       coalesce((SELECT sum(list_revenue) FROM dated_lines l
                 WHERE l.product_id = p.product_id
                   AND order_date BETWEEN period_start AND period_end), 0) AS period_revenue
FROM periods p
