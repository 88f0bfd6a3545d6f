SELECT
    state,
    product,
    week_start,
    count(*) AS n,
    avg(price) AS mean_price,
    min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (loaded_at::DATE - collected_date > 60) AS n_late
FROM dated_prices
GROUP BY ALL
