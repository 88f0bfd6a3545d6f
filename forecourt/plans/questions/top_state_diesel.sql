SELECT product, state, avg(price) AS mean_price
FROM prices
WHERE product IN ('DIESEL', 'DIESEL S10')
GROUP BY product, state
QUALIFY row_number() OVER (PARTITION BY product ORDER BY sum(fine) // count(*) DESC, state NULLS LAST) = 1
