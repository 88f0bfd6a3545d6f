WITH RECURSIVE addresses AS (
    SELECT DISTINCT tax_id, state, city, street, street_number FROM records WHERE tax_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.tax_id, b.tax_id AS other
    FROM addresses AS a JOIN addresses AS b USING (state, city, street, street_number)
    WHERE street_number <> 'S/N'
),
reachable (tax_id, other) AS (
    SELECT DISTINCT tax_id, tax_id FROM addresses
    UNION
    SELECT reachable.tax_id, links.other FROM reachable JOIN links ON links.tax_id = reachable.other
)
SELECT tax_id, min(other) AS station_key, count(*) AS n_tax_ids FROM reachable GROUP BY tax_id
