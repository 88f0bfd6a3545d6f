SELECT product, rank, coalesce(neighborhood, 'N/A') AS neighborhood, mean_price
FROM (
    SELECT
        product,
        neighborhood,
        avg(price) AS mean_price,
        row_number() OVER (PARTITION BY product ORDER BY sum(fine) // count(*) DESC, neighborhood NULLS LAST)::INT AS rank
    FROM prices
    WHERE city = 'RECIFE' AND product IN ('DIESEL', 'DIESEL S10')
    GROUP BY product, neighborhood
)
WHERE rank <= 3
