WITH history AS (
    SELECT *, order_date < start_date AS is_before,
           order_date BETWEEN start_date AND end_date AS is_during
    FROM promotions LEFT JOIN dated_lines USING (product_id)
    WHERE start_date <= end_date
), scores AS (
    SELECT promotion_id,
           max(end_date - start_date + 1)::INT AS promo_days,
           coalesce(sum(quantity) FILTER (is_during), 0)::BIGINT AS units,
           count(DISTINCT customer_id) FILTER (is_during) AS buyers,
           coalesce(sum(list_revenue) FILTER (is_during), 0) AS promo_revenue,
           coalesce(sum(list_revenue) FILTER (is_before), 0)::DOUBLE
               / max(start_date - order_date) FILTER (is_before) AS baseline_per_day
    FROM history
    GROUP BY promotion_id
)
SELECT *, promo_revenue - baseline_per_day * promo_days AS incremental_revenue FROM scores
