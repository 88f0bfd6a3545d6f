SELECT tax_id, product, collected_date, price, station, brand
FROM dated_prices
WHERE tax_id IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tax_id, product
    ORDER BY collected_date DESC, loaded_at DESC, price DESC, station NULLS LAST, brand NULLS LAST
) = 1
