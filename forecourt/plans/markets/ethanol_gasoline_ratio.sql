SELECT
    state,
    city,
    month_start,
    count(*) FILTER (product = 'ETANOL') AS n_ethanol,
    count(*) FILTER (product = 'GASOLINA') AS n_gasoline,
    avg(price) FILTER (product = 'ETANOL') AS ethanol_mean,
    avg(price) FILTER (product = 'GASOLINA') AS gasoline_mean,
    ethanol_mean / nullif(gasoline_mean, 0) AS price_ratio
FROM dated_prices
GROUP BY state, city, month_start
HAVING n_ethanol > 0 AND n_gasoline > 0
