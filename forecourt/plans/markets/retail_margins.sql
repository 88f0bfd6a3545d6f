WITH cost_texts AS (
    SELECT
        *,
        regexp_replace(
            replace(replace(purchase_price, 'R$', ''), ',', '.'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ) AS cost_text
    FROM dated_prices
),
costs AS (
    SELECT *, TRY_CAST(cost_text AS DECIMAL(12, 4)) AS paid
    FROM cost_texts
    WHERE regexp_full_match(cost_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT
    state,
    product,
    year(collected_date)::INT AS collected_year,
    count(*) AS n,
    count(*) FILTER (price < paid) AS n_below_cost,
    avg(paid) AS mean_cost,
    avg(price - paid) AS mean_margin,
    median((price - paid)::DOUBLE) AS median_margin
FROM costs
WHERE paid IS NOT NULL
GROUP BY state, product, collected_year
