WITH traced AS (
    SELECT
        source_file,
        count(*) OVER (PARTITION BY source_file) AS n_rows,
        first_value(source_file) OVER (
            PARTITION BY
                region_code, state, city, station, tax_id, street, street_number, address_note, neighborhood,
                postal_code, product, collected_on, sale_price, purchase_price, price_unit, brand
            ORDER BY loaded_at, source_file
        ) AS earlier_file
    FROM price_rows
)
SELECT source_file, earlier_file, count(*) AS n_shared, n_rows
FROM traced
WHERE earlier_file <> source_file
GROUP BY source_file, earlier_file, n_rows
