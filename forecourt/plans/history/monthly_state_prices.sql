WITH months AS (
    SELECT
        state,
        product,
        month_start,
        count(*) AS n,
        avg(price) AS mean_price,
        row_number() OVER (
            PARTITION BY product, month_start ORDER BY sum(fine) // count(*) DESC, state NULLS LAST
        )::INT AS state_rank
    FROM dated_prices
    GROUP BY state, product, month_start
)
SELECT
    this.* EXCLUDE (state_rank),
    month_ago.mean_price AS previous_month_mean,
    year_ago.mean_price AS previous_year_mean,
    this.state_rank
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.state IS NOT DISTINCT FROM this.state
    AND month_ago.product IS NOT DISTINCT FROM this.product
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.state IS NOT DISTINCT FROM this.state
    AND year_ago.product IS NOT DISTINCT FROM this.product
    AND year_ago.month_start = this.month_start - INTERVAL 1 YEAR
