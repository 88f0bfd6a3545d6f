WITH observed AS (
    SELECT [state, city, product] AS series, week_start, count(*) AS n, sum(price) AS total FROM dated_prices GROUP BY ALL
),
calendar AS (
    SELECT series, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM observed
    GROUP BY series
)
SELECT
    calendar.series[1] AS state,
    calendar.series[2] AS city,
    calendar.series[3] AS product,
    calendar.week_start,
    coalesce(observed.n, 0) AS n,
    (sum(total) OVER (so_far ROWS 3 PRECEDING))::DOUBLE / sum(observed.n) OVER (so_far ROWS 3 PRECEDING) AS moving_mean,
    last_value(total::DOUBLE / observed.n IGNORE NULLS) OVER so_far AS last_mean
FROM calendar
LEFT JOIN observed ON calendar.series IS NOT DISTINCT FROM observed.series AND calendar.week_start = observed.week_start
WINDOW so_far AS (PARTITION BY calendar.series ORDER BY calendar.week_start)
