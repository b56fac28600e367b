SELECT
    dimension, segment, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
    avg(total_quantity) AS mean_quantity,
    (row_number() OVER (PARTITION BY dimension ORDER BY mean_quantity, segment))::INTEGER AS demand_rank
FROM ml_features UNPIVOT (segment FOR dimension IN (abc_class, abc_xyz_class))
GROUP BY dimension, segment
