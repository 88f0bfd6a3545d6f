SELECT file_name, line_no, len(fields)::INT AS n_fields, state, city, station, neighborhood, product, price, brand
FROM lines_by_position
