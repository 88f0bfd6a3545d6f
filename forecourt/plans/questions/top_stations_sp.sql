SELECT
    product,
    row_number() OVER (PARTITION BY product ORDER BY sum(fine) // count(*) DESC, station NULLS LAST)::INT AS rank,
    station,
    avg(price) AS mean_price
FROM prices
WHERE state = 'SP' AND product IN ('GASOLINA', 'ETANOL', 'DIESEL')
GROUP BY product, station
QUALIFY rank <= 3
