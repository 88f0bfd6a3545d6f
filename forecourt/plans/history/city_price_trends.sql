SELECT
    state,
    city,
    product,
    count(*) AS n,
    min(collected_date) AS first_date,
    max(collected_date) AS last_date,
    avg(price) + regr_slope(price, day) * (min(day) - avg(day)) AS start_price,
    avg(price) + regr_slope(price, day) * (max(day) - avg(day)) AS end_price
FROM (SELECT *, collected_date - DATE '2020-01-01' AS day FROM dated_prices)
GROUP BY state, city, product
HAVING first_date < last_date
