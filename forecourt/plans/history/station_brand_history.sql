WITH votes AS (
    SELECT tax_id, collected_date, brand, count(*) AS n
    FROM records
    WHERE tax_id IS NOT NULL AND collected_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT tax_id, collected_date, first(brand ORDER BY brand IS NULL, n DESC, brand) AS brand FROM votes GROUP BY ALL
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY tax_id ORDER BY collected_date)
            - row_number() OVER (PARTITION BY tax_id, brand ORDER BY collected_date) AS run
    FROM days
)
SELECT
    tax_id,
    min(collected_date) AS valid_from,
    brand,
    max(collected_date) AS last_seen,
    lead(valid_from) OVER (PARTITION BY tax_id ORDER BY valid_from) AS valid_to,
    count(*) AS n_days
FROM runs
GROUP BY tax_id, brand, run
