SELECT
    source_file,
    state,
    city,
    station,
    product,
    collected_date,
    price,
    lower / 10000 AS lower_quartile,
    upper / 10000 AS upper_quartile
FROM (
    SELECT
        *,
        quantile_cont(ticks::DOUBLE, 0.25) OVER market AS lower,
        quantile_cont(ticks::DOUBLE, 0.75) OVER market AS upper
    FROM dated_prices
    WINDOW market AS (PARTITION BY state, product, month_start)
)
WHERE ticks NOT BETWEEN lower - 3 * (upper - lower) AND upper + 3 * (upper - lower)
