SELECT
    now.product_id, now.month_start, now.total_revenue, now.abc_xyz_class,
    earlier.abc_xyz_class AS previous_class,
    ifnull(earlier.abc_xyz_class <> now.abc_xyz_class, false) AS moved
FROM period_segments now
LEFT JOIN period_segments earlier
    ON earlier.product_id = now.product_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.month_start IS NOT NULL
