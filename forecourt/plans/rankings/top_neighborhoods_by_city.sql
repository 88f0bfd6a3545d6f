SELECT state, city, product, extreme, rank, coalesce(neighborhood, 'N/A') AS neighborhood, n, mean_price
FROM (
    SELECT
        state,
        city,
        product,
        neighborhood,
        count(*) AS n,
        avg(price) AS mean_price,
        row_number() OVER (market ORDER BY sum(fine) // count(*) DESC, neighborhood NULLS LAST)::INT AS highest,
        row_number() OVER (market ORDER BY sum(fine) // count(*), neighborhood NULLS LAST)::INT AS lowest
    FROM prices
    GROUP BY state, city, product, neighborhood
    WINDOW market AS (PARTITION BY state, city, product)
) UNPIVOT (rank FOR extreme IN (highest, lowest))
WHERE rank <= 3
