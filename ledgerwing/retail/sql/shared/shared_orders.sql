-- Orders per ordered pair of products; a product paired with itself gives its own orders.
SELECT x.product_id AS a, y.product_id AS b, count(*) AS n_orders
FROM basket_items x JOIN basket_items y USING (order_id)
GROUP BY ALL
