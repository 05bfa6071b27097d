WITH twos AS (
    SELECT order_id, [x.product_id, y.product_id] AS ids
    FROM basket_items x JOIN basket_items y USING (order_id)
    WHERE x.product_id < y.product_id
    QUALIFY count(*) OVER (PARTITION BY x.product_id, y.product_id) >= 10
), threes AS (
    SELECT order_id, list_append(s.ids, product_id) AS ids
    FROM twos s JOIN basket_items USING (order_id)
    WHERE product_id > s.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.ids, product_id) >= 10
), fours AS (
    SELECT order_id, list_append(s.ids, product_id) AS ids
    FROM threes s JOIN basket_items USING (order_id)
    WHERE product_id > s.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.ids, product_id) >= 10
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS n_orders
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
