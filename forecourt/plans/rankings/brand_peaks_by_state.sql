SELECT state, brand, price AS max_price, count(*) OVER (PARTITION BY state, brand, price) AS n_at_max, product, city, station
FROM prices
WHERE brand IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, brand ORDER BY price DESC, product NULLS LAST, city NULLS LAST, station NULLS LAST
) = 1
