WITH RECURSIVE links AS (
    SELECT pair.a, pair.b
    FROM shared_orders pair
    JOIN shared_orders x ON x.a = pair.a AND x.b = pair.a
    JOIN shared_orders y ON y.a = pair.b AND y.b = pair.b
    WHERE pair.a <> pair.b AND pair.n_orders >= 3
      AND 20 * pair.n_orders >= x.n_orders + y.n_orders - pair.n_orders
), reached AS (
    -- Only a product below all its neighbours can be the smallest of its bundle.
    SELECT a AS product_id, a AS source FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, source FROM reached JOIN links ON a = product_id
)
SELECT product_id, min(source) AS bundle_id, count(*) OVER (PARTITION BY min(source)) AS bundle_size
FROM reached
GROUP BY product_id
