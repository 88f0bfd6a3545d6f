WITH outlet_weeks AS (
    SELECT state, city, product, tax_id, week_start, avg(price) AS mean_price
    FROM dated_prices
    WHERE tax_id IS NOT NULL AND city IS NOT NULL AND price > 0
    GROUP BY ALL
),
uniform_weeks AS (
    SELECT
        state,
        city,
        product,
        week_start,
        count(*) AS n_outlets,
        stddev_pop(mean_price) / avg(mean_price) AS variation,
        week_start - lag(week_start) OVER (PARTITION BY state, city, product ORDER BY week_start) AS days_since
    FROM outlet_weeks
    GROUP BY state, city, product, week_start
    HAVING n_outlets >= 3 AND variation <= 0.01
),
spells AS (
    SELECT
        *,
        count_if(days_since IS DISTINCT FROM 7) OVER (PARTITION BY state, city, product ORDER BY week_start) AS spell
    FROM uniform_weeks
)
SELECT
    state,
    city,
    product,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    count(*) AS n_weeks,
    min(n_outlets) AS fewest_outlets,
    avg(variation) AS mean_variation
FROM spells
GROUP BY state, city, product, spell
