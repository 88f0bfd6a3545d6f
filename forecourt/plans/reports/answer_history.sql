WITH days AS (
    SELECT DISTINCT uploaded_at::DATE AS load_day FROM csv_uploads
),
standing AS (
    SELECT load_day, upload_id
    FROM days JOIN csv_uploads ON uploaded_at::DATE <= load_day
    QUALIFY row_number() OVER (PARTITION BY load_day, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
priced AS (
    SELECT load_day, state, city, station, neighborhood, product, price, brand
    FROM lines_by_header JOIN standing USING (upload_id)
    WHERE price IS NOT NULL
),
entries (load_day, section_no, product, label, price) AS (
    SELECT load_day, 2, product, station, price
    FROM priced
    WHERE state = 'SP' AND product IN ('GASOLINA', 'ETANOL', 'DIESEL')
    UNION ALL
    SELECT load_day, 3, product, state, price FROM priced WHERE product IN ('DIESEL', 'DIESEL S10')
    UNION ALL
    SELECT load_day, 5, product, city, price FROM priced WHERE product = 'DIESEL'
    UNION ALL
    SELECT load_day, 6, product, neighborhood, price
    FROM priced
    WHERE city = 'RECIFE' AND product IN ('DIESEL', 'DIESEL S10')
),
ranked AS (
    SELECT
        load_day,
        section_no,
        product,
        label,
        avg(price) AS amount,
        (sum(price) * 10000)::HUGEINT * 100000000000000 // count(*) AS score,
        row_number() OVER (list ORDER BY score DESC, label NULLS LAST)::INT AS from_top,
        row_number() OVER (list ORDER BY score, label NULLS LAST) AS from_bottom
    FROM entries
    GROUP BY load_day, section_no, product, label
    WINDOW list AS (PARTITION BY load_day, section_no, product)
)
SELECT
    load_day,
    1 AS section_no,
    product,
    1 AS item_no,
    NULL AS label,
    coalesce(avg(price), 0) AS amount,
    coalesce(median(price::DOUBLE), 0) AS median_price,
    coalesce(stddev_pop(price), 0) AS stddev_price
FROM (SELECT load_day, unnest((SELECT list(product) FROM main_fuels)) AS product FROM days)
LEFT JOIN priced USING (load_day, product)
GROUP BY load_day, product
UNION ALL
SELECT load_day, 0, 'DIESEL', 1, 'SP', avg(price) FILTER (state = 'SP' AND product = 'DIESEL'), NULL, NULL
FROM days LEFT JOIN priced USING (load_day)
GROUP BY load_day
UNION ALL
SELECT load_day, section_no, product, from_top, label, amount, NULL, NULL
FROM ranked
WHERE from_top <= IF(section_no IN (2, 6), 3, 1)
UNION ALL
SELECT load_day, section_no, product, 2, label, amount, NULL, NULL FROM ranked WHERE section_no = 5 AND from_bottom = 1
UNION ALL
SELECT
    load_day,
    4,
    NULL,
    row_number() OVER (PARTITION BY load_day ORDER BY brand NULLS LAST)::INT,
    brand,
    max(price)::DOUBLE,
    NULL,
    NULL
FROM priced
WHERE state = 'SP'
GROUP BY load_day, brand
