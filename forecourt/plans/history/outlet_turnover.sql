WITH outlets AS (
    SELECT state, tax_id, list(DISTINCT date_trunc('month', collected_date)::DATE) AS visited
    FROM records
    WHERE tax_id IS NOT NULL AND collected_date IS NOT NULL
    GROUP BY ALL
),
outlet_months AS (
    SELECT *, list_contains(visited, (month_start - INTERVAL 1 MONTH)::DATE) AS continues
    FROM (SELECT *, unnest(visited) AS month_start FROM outlets)
)
SELECT
    state,
    month_start,
    count(*) AS n_outlets,
    count(*) FILTER (month_start = list_min(visited)) AS n_new,
    count(*) FILTER (continues) AS n_continuing,
    count(*) FILTER (NOT continues AND month_start > list_min(visited)) AS n_returning,
    count(*) FILTER (month_start = list_max(visited)) AS n_last_seen
FROM outlet_months
GROUP BY state, month_start
