SELECT count(price) AS n, avg(price) AS mean_price
FROM lines_by_header
WHERE is_current AND state = 'SP' AND product = 'DIESEL'
