SELECT
    state,
    product,
    count(*) AS n_cities,
    first(city ORDER BY score DESC, city NULLS LAST) AS dearest_city,
    max(mean_price) AS dearest_mean,
    first(city ORDER BY score, city NULLS LAST) AS cheapest_city,
    min(mean_price) AS cheapest_mean
FROM (SELECT state, product, city, avg(price) AS mean_price, sum(fine) // count(*) AS score FROM prices GROUP BY ALL)
GROUP BY state, product
