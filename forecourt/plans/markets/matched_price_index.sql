WITH outlet_months AS (
    SELECT state, product, tax_id, month_start, sum(ticks)::DOUBLE / (count(*) * 10000) AS mean_price
    FROM dated_prices
    WHERE tax_id IS NOT NULL AND price > 0
    GROUP BY ALL
),
links AS (
    SELECT
        this.state,
        this.product,
        this.month_start,
        count(*) AS n_outlets,
        count(month_ago.mean_price) AS n_matched,
        exp(avg(ln(this.mean_price / month_ago.mean_price))) AS factor
    FROM outlet_months AS this
    LEFT JOIN outlet_months AS month_ago
        ON month_ago.state IS NOT DISTINCT FROM this.state
        AND month_ago.product IS NOT DISTINCT FROM this.product
        AND month_ago.tax_id = this.tax_id
        AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    * EXCLUDE (factor),
    factor - 1 AS monthly_change,
    100 * product(coalesce(factor, 1)) OVER (PARTITION BY state, product ORDER BY month_start) AS price_index
FROM links
