WITH listings AS (
    SELECT unnamed_0, product_id, lower(trim(brand_name, ' ')) AS brand, lower(trim(manufacturer_name, ' ')) AS maker
    FROM raw_products
    WHERE product_id IS NOT NULL
),
usual_brand AS (SELECT brand FROM listings GROUP BY brand ORDER BY count(brand) DESC, brand LIMIT 1),
usual_makers AS (
    SELECT brand, maker AS usual_maker
    FROM listings
    GROUP BY brand, maker
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY count(maker) DESC, maker) = 1
)
SELECT
    unnamed_0,
    product_id,
    coalesce(brand, (FROM usual_brand), 'unknown') AS brand_name,
    coalesce(maker, usual_maker, 'unknown') AS manufacturer_name,
    brand IS NULL AS brand_filled,
    maker IS NULL AS manufacturer_filled
FROM listings
LEFT JOIN usual_makers USING (brand)
