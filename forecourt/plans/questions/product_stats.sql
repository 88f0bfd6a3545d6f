SELECT
    product,
    count(price) AS n,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    stddev_pop(price) AS stddev_price
FROM main_fuels LEFT JOIN prices USING (product)
GROUP BY product
