SELECT *, count(*) AS n_rows, if(key_value IS NULL, 'null', 'duplicate') AS violation
FROM key_values
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR n_rows > 1
