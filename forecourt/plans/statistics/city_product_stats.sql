SELECT
    state,
    city,
    product,
    count(*) AS n,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    stddev_pop(price) AS population_stddev,
    stddev_samp(price) AS sample_stddev
FROM prices
GROUP BY ALL
