SELECT
    count(*) AS product_count, count(*) FILTER (prices > 3) AS varied_products,
    avg(prices) AS mean_prices, stddev_samp(prices) AS stddev_prices, min(prices) AS min_prices,
    quantile_cont(prices, 0.25) AS p25, quantile_cont(prices, 0.5) AS p50, quantile_cont(prices, 0.75) AS p75,
    max(prices) AS max_prices
FROM (SELECT count(DISTINCT avg_selling_price) AS prices FROM ml_features GROUP BY product_id)
