SELECT
    source_file,
    product,
    count(*) FILTER (price IS NOT NULL AND dot_price IS NOT NULL) AS n_both,
    count(price) - n_both AS n_only_standard,
    count(dot_price) - n_both AS n_only_dot,
    count(*) - n_both - n_only_standard - n_only_dot AS n_neither,
    avg(price) AS mean_standard,
    avg(dot_price) AS mean_dot
FROM records
GROUP BY source_file, product
