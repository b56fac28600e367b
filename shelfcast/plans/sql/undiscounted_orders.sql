-- The order that the fallback plan would place at the end of each day, with no discount ahead.
SELECT
    trailing_quantiles.*,
    abc_xyz_class,
    -- Safety stock multiplier of each segment.
    MAP {'AX': 1.5, 'AY': 1.3, 'AZ': 1.2, 'BX': 1.3, 'BY': 1.2, 'BZ': 1.1, 'CX': 1.2, 'CY': 1.1, 'CZ': 1.0}[abc_xyz_class]
        AS multiplier,
    ceil(round(5 * q50 + greatest(q90 - q50, 0.1 * q50) * multiplier, 6))::BIGINT AS reorder_qty,
    sale_date = max(sale_date) OVER () AND product_id IN (SELECT product_id FROM stage_products) AS in_current_plan
FROM trailing_quantiles
JOIN abc_xyz_segments USING (product_id)
