SELECT
    state,
    product,
    row_number() OVER (market ORDER BY sum(fine) // count(*) DESC, station NULLS LAST)::INT AS rank,
    station,
    count(*) AS n,
    avg(price) AS mean_price,
    (sum(sum(price)) OVER market)::DOUBLE / sum(count(*)) OVER market AS state_mean
FROM prices
GROUP BY state, product, station
WINDOW market AS (PARTITION BY state, product)
QUALIFY rank <= 3
