SELECT
    source_file,
    len(content) AS n_rows,
    first_value(source_file) OVER (PARTITION BY content ORDER BY first_loaded_at, source_file) AS original_file,
    original_file <> source_file AS is_repeat
FROM (
    SELECT source_file, min(loaded_at) AS first_loaded_at, list(record ORDER BY record) AS content
    FROM (SELECT source_file, loaded_at, [*COLUMNS(* EXCLUDE (source_file, loaded_at))] AS record FROM price_rows)
    GROUP BY source_file
)
