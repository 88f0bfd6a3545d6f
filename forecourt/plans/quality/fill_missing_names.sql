WITH known AS (
    UNPIVOT (
        SELECT DISTINCT tax_id, collected_date, state, city, station, neighborhood
        FROM records
        WHERE collected_date IS NOT NULL
    ) ON state, city, station, neighborhood INTO NAME field VALUE spelling
),
nearest AS (
    SELECT visit.tax_id, visit.collected_date, field, spelling
    FROM (SELECT DISTINCT tax_id, collected_date FROM dated_prices) AS visit
    JOIN known ON known.tax_id = visit.tax_id
    QUALIFY row_number() OVER (
        PARTITION BY visit.tax_id, visit.collected_date, field
        ORDER BY abs(known.collected_date - visit.collected_date), known.collected_date, spelling
    ) = 1
),
offers AS (
    SELECT tax_id, collected_date, map_from_entries(list((field, spelling))) AS offer FROM nearest GROUP BY ALL
)
SELECT
    source_file,
    tax_id,
    collected_date,
    coalesce(prices.state, offer['state']) AS state,
    coalesce(prices.city, offer['city']) AS city,
    coalesce(prices.station, offer['station']) AS station,
    coalesce(prices.neighborhood, offer['neighborhood']) AS neighborhood,
    product,
    price,
    brand,
    (prices.state IS NULL AND offer['state'] IS NOT NULL)::INT
        + (prices.city IS NULL AND offer['city'] IS NOT NULL)::INT
        + (prices.station IS NULL AND offer['station'] IS NOT NULL)::INT
        + (prices.neighborhood IS NULL AND offer['neighborhood'] IS NOT NULL)::INT AS n_filled
FROM prices
LEFT JOIN offers USING (tax_id, collected_date)
