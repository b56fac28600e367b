SELECT
    product_id,
    city_name,
    sum(quantity) / count(DISTINCT sale_date) AS city_avg,
    any_value(list_avg(quantities)) AS national_avg,
    city_avg / national_avg AS geo_demand_index
FROM valid_lines
JOIN product_lifetimes USING (product_id)
GROUP BY product_id, city_name
