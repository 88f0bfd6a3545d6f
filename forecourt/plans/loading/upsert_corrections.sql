SELECT tax_id, product, collected_date, price, source_file
FROM dated_prices
WHERE tax_id IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tax_id, product, collected_date ORDER BY loaded_at DESC, source_file DESC, price DESC
) = 1
