SELECT
    * EXCLUDE (score),
    row_number() OVER (
        PARTITION BY product ORDER BY score DESC, state NULLS LAST, city NULLS LAST, station NULLS LAST
    ) AS national_rank,
    row_number() OVER (PARTITION BY product, state, city ORDER BY score DESC, station NULLS LAST) AS city_rank
FROM (
    SELECT product, state, city, station, count(*) AS n, avg(price) AS mean_price, sum(fine) // n AS score
    FROM prices
    GROUP BY product, state, city, station
)
