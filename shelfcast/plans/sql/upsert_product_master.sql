WITH newest AS (
    SELECT DISTINCT ON (product_id)
        product_id, lower(trim(COLUMNS('^(.*_name|unit|.*_type|.*_category)$'), ' ')), COLUMNS('category_id'),
        change_id, deleted
    FROM product_updates
    WHERE product_id IS NOT NULL
    ORDER BY change_id DESC
)
SELECT * EXCLUDE (deleted)
    REPLACE (ifnull(brand_name, 'unknown') AS brand_name, ifnull(manufacturer_name, 'unknown') AS manufacturer_name)
FROM newest
WHERE deleted IS NOT TRUE
UNION ALL BY NAME
SELECT * EXCLUDE (master_rows, conflicting) FROM dedupe_product_master ANTI JOIN product_updates USING (product_id)
