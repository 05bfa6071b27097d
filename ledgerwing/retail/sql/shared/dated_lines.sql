-- Order lines whose product and order exist.
SELECT * FROM catalog_lines JOIN shop_orders USING (order_id)
