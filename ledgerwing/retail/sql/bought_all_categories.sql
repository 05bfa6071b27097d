SELECT customer_id FROM purchases WHERE category = 'Electronics'
INTERSECT
SELECT customer_id FROM purchases WHERE category = 'Sports'
