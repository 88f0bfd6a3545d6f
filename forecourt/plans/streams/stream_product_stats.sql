SELECT
    product,
    count(*) AS n,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    stddev_pop(price) AS stddev_price
FROM prices
GROUP BY product
