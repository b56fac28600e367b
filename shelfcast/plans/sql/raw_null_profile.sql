WITH counts AS (
    UNPIVOT (
        SELECT 'raw_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_sales
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    )
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null_count
),
declared AS (
    SELECT column_name, column_type FROM (DESCRIBE raw_sales)
    UNION SELECT column_name, column_type FROM (DESCRIBE raw_products)
)
SELECT
    table_name,
    column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    row_count,
    row_count - non_null_count AS null_count,
    non_null_count
FROM counts
JOIN declared USING (column_name)
