SELECT
    regexp_replace(COLUMNS(['state', 'city', 'station', 'neighborhood', 'product']), '[\r\n]', ' ', 'g') AS "\0",
    price,
    regexp_replace(brand, '[\r\n]', ' ', 'g') AS brand
FROM prices
