WITH priced AS (
    SELECT * FROM lines_by_position WHERE price IS NOT NULL
),
entries (section_no, product, label, price) AS (
    SELECT 2, product, station, price FROM priced WHERE state = 'SP' AND product IN ('GASOLINA', 'ETANOL', 'DIESEL')
    UNION ALL
    SELECT 3, product, state, price FROM priced WHERE product IN ('DIESEL', 'DIESEL S10')
    UNION ALL
    SELECT 5, product, city, price FROM priced WHERE product = 'DIESEL'
    UNION ALL
    SELECT 6, product, neighborhood, price FROM priced WHERE city = 'RECIFE' AND product IN ('DIESEL', 'DIESEL S10')
),
ranked AS (
    SELECT
        section_no,
        product,
        label,
        avg(price) AS amount,
        (sum(price) * 10000)::HUGEINT * 100000000000000 // count(*) AS score,
        row_number() OVER (PARTITION BY section_no, product ORDER BY score DESC, label NULLS LAST)::INT AS from_top,
        row_number() OVER (PARTITION BY section_no, product ORDER BY score, label NULLS LAST) AS from_bottom
    FROM entries
    GROUP BY section_no, product, label
)
SELECT
    1 AS section_no,
    product,
    1 AS item_no,
    NULL AS label,
    coalesce(avg(price), 0) AS amount,
    coalesce(median(price::DOUBLE), 0) AS median_price,
    coalesce(stddev_pop(price), 0) AS stddev_price
FROM main_fuels LEFT JOIN priced USING (product)
GROUP BY product
UNION ALL
SELECT section_no, product, from_top, label, amount, NULL, NULL FROM ranked WHERE from_top <= IF(section_no IN (2, 6), 3, 1)
UNION ALL
SELECT section_no, product, 2, label, amount, NULL, NULL FROM ranked WHERE section_no = 5 AND from_bottom = 1
UNION ALL
SELECT 4, NULL, row_number() OVER (ORDER BY brand NULLS LAST)::INT, brand, max(price)::DOUBLE, NULL, NULL
FROM priced
WHERE state = 'SP'
GROUP BY brand
