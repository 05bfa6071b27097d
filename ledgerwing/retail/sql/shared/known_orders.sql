-- Orders whose customer exists.
SELECT * FROM shop_orders JOIN customers USING (customer_id)
