-- Order lines whose product exists.
SELECT i.*, p.category, p.product_name, p.unit_price AS list_price,
       i.quantity * p.unit_price::DECIMAL(24, 2) AS list_revenue,
       i.quantity * i.unit_price::DECIMAL(24, 2) AS line_revenue
FROM order_items i JOIN products p USING (product_id)
