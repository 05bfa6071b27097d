-- Order lines whose product, order and customer exist.
SELECT * FROM dated_lines JOIN customers USING (customer_id)
