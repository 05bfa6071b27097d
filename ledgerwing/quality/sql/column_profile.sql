WITH described AS (
    SELECT 'flights' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE flights)
    UNION ALL
    SELECT 'airports', row_number() OVER (), * FROM (DESCRIBE airports)
), cells AS (
    SELECT 'flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, position::INT AS ordinal_position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       count(cells.column_name) AS n_rows,
       count(cells.column_name) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
