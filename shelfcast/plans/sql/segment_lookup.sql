WITH known AS (SELECT DISTINCT product_id, abc_class, xyz_class, abc_xyz_class, demand_cov FROM ml_features)
SELECT *, abc_class IS NOT NULL AS found
FROM (SELECT DISTINCT request_id, product_id FROM service_requests WHERE endpoint = 'segment')
LEFT JOIN known USING (product_id)
