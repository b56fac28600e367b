SELECT 'staging' AS layer, 'products_cleaned' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS product_count
FROM stage_products
UNION ALL SELECT 'staging', 'sales_cleaned', count(*), count(DISTINCT product_id) FROM stage_sales
UNION ALL SELECT 'core', 'sales_daily', count(*), count(DISTINCT product_id) FROM core_sales_daily
UNION ALL SELECT 'core', 'sales_daily_city', count(*), count(DISTINCT product_id) FROM core_sales_daily_city
UNION ALL SELECT 'core', 'price_history', count(*), count(DISTINCT product_id) FROM core_price_history
UNION ALL SELECT 'core', 'products', count(*), count(DISTINCT product_id) FROM core_products
UNION ALL SELECT 'feature', 'abc_xyz', count(*), count(DISTINCT product_id) FROM abc_xyz_segments
UNION ALL SELECT 'feature', 'geo_demand_index', count(*), count(DISTINCT product_id) FROM geo_demand_index
UNION ALL SELECT 'feature', 'ml_features', count(*), count(DISTINCT product_id) FROM ml_features
