WITH cells AS (
    SELECT state, city, product, month_start, brand, count(*) AS n, sum(price) AS total FROM dated_prices GROUP BY ALL
),
rivals AS (
    SELECT state, city, product, month_start, own.brand, sum(rival.total)::DOUBLE / sum(rival.n) AS mean
    FROM cells AS own JOIN cells AS rival USING (state, city, product, month_start)
    WHERE own.brand <> rival.brand
    GROUP BY ALL
)
SELECT
    brand,
    product,
    count(*) AS n,
    avg(price) AS mean_price,
    avg(rivals.mean) AS rival_mean,
    mean_price / nullif(rival_mean, 0) AS price_index
FROM dated_prices JOIN rivals USING (state, city, product, month_start, brand)
GROUP BY brand, product
