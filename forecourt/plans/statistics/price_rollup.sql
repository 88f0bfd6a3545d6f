SELECT
    product,
    CASE grouping(state, city, neighborhood)
        WHEN 7 THEN 'country' WHEN 3 THEN 'state' WHEN 1 THEN 'city' ELSE 'neighborhood'
    END AS area_level,
    state,
    city,
    neighborhood,
    count(*) AS n,
    count(DISTINCT tax_id) AS n_outlets,
    avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price,
    max(price) AS max_price
FROM prices
GROUP BY product, ROLLUP (state, city, neighborhood)
