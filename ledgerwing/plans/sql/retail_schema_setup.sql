WITH declared(table_name, column_name, key_type) AS (
    VALUES ('customers', 'customer_id', 'primary'),
           ('products', 'product_id', 'primary'),
           ('shop_orders', 'order_id', 'primary'),
           ('order_items', 'order_item_id', 'primary'),
           ('promotions', 'promotion_id', 'primary'),
           ('shop_orders', 'customer_id', 'foreign'),
           ('order_items', 'order_id', 'foreign'),
           ('order_items', 'product_id', 'foreign'),
           ('promotions', 'product_id', 'foreign')
), violations AS (
    SELECT * FROM key_values
    QUALIFY key_value IS NULL OR count(*) OVER (PARTITION BY table_name, key_value) > 1
    UNION ALL
    SELECT * FROM orphans
), counted AS (
    SELECT *,
           (SELECT count(*) FROM key_values k WHERE k.table_name = d.table_name) AS n_rows,
           (SELECT count(*) FROM violations v
            WHERE v.table_name = d.table_name AND v.column_name = d.column_name) AS n_violations
    FROM declared d
)
SELECT *, n_violations = 0 AS holds FROM counted
