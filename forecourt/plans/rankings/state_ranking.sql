SELECT
    *,
    row_number() OVER (PARTITION BY product ORDER BY rounded_mean DESC, state NULLS LAST)::INT AS rank_dearest,
    row_number() OVER (PARTITION BY product ORDER BY rounded_mean, state NULLS LAST)::INT AS rank_cheapest,
    'R$' || rounded_mean AS price_text
FROM (
    SELECT product, state, count(*) AS n, (sum(ticks) // n * 0.0001)::DECIMAL(12, 2) AS rounded_mean
    FROM prices
    GROUP BY product, state
)
