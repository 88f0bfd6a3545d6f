SELECT DISTINCT state, city, station, tax_id, neighborhood, product, brand, collected_date, price FROM prices
