SELECT source_file, state, city, station, neighborhood, product, price, brand FROM prices
