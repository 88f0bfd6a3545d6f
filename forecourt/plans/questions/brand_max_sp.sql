SELECT brand, coalesce(brand, 'SEM BANDEIRA') AS brand_label, max(price) AS max_price
FROM prices
WHERE state = 'SP'
GROUP BY brand
