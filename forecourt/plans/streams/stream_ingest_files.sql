SELECT file_name, line_no, state, city, station, neighborhood, product, price, brand
FROM lines_by_header
WHERE previous_id IS NULL AND price IS NOT NULL
