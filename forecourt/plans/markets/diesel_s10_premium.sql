SELECT
    state,
    year(collected_date)::INT AS survey_year,
    count(*) AS n_pairs,
    avg(diesel) AS diesel_mean,
    avg(s10) AS s10_mean,
    (median(((s10 - diesel) * 100000)::BIGINT)::BIGINT * 0.00001)::DECIMAL(14, 5) AS median_premium
FROM (
    SELECT
        state,
        collected_date,
        first(price ORDER BY loaded_at DESC, price DESC) FILTER (product = 'DIESEL') AS diesel,
        first(price ORDER BY loaded_at DESC, price DESC) FILTER (product = 'DIESEL S10') AS s10
    FROM dated_prices
    WHERE tax_id IS NOT NULL
    GROUP BY state, tax_id, collected_date
)
WHERE diesel IS NOT NULL AND s10 IS NOT NULL
GROUP BY ALL
