SELECT
    *,
    lag(collected_date) OVER visits AS previous_date,
    lag(price) OVER visits AS previous_price,
    price - previous_price AS price_change
FROM (
    SELECT tax_id, product, collected_date, first(price ORDER BY loaded_at DESC, price DESC) AS price
    FROM dated_prices
    WHERE tax_id IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
WINDOW visits AS (PARTITION BY tax_id, product ORDER BY collected_date)
QUALIFY price_change <> 0
