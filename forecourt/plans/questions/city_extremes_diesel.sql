WITH cities AS (
    SELECT city, avg(price) AS mean_price, sum(fine) // count(*) AS score FROM prices WHERE product = 'DIESEL' GROUP BY city
)
(SELECT 'highest' AS extreme, city, mean_price FROM cities ORDER BY score DESC, city NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'lowest', city, mean_price FROM cities ORDER BY score, city NULLS LAST LIMIT 1)
