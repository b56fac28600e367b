SELECT * REPLACE (ifnull(brand_name, 'unknown') AS brand_name, ifnull(manufacturer_name, 'unknown') AS manufacturer_name)
FROM (
    SELECT unnamed_0, product_id, lower(trim(COLUMNS('^(.*_name|unit|.*_type|.*_category)$'), ' ')), COLUMNS('category_id')
    FROM raw_products
)
WHERE product_id IS NOT NULL
