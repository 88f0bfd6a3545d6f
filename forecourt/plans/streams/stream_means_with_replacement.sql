SELECT state, product, count(*) AS n, avg(price) AS mean_price, max(price) AS max_price
FROM lines_by_header
WHERE is_current AND price IS NOT NULL
GROUP BY ALL
