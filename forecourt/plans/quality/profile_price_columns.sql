WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (source_file, loaded_at) FROM price_rows)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(IF(value IS NULL, n, 0))::BIGINT AS n_null,
    sum(IF(value = '', n, 0))::BIGINT AS n_empty,
    sum(IF(regexp_matches(value, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$'), n, 0))::BIGINT AS n_padded,
    count(*) FILTER (value <> '') AS n_distinct,
    (max(length(value)) FILTER (value <> ''))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    max(IF(value <> '', n, 0)) AS top_count
FROM counts
GROUP BY column_name
