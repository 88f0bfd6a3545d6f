-- Tables that the statements share. "ticks" is a price in ten-thousandths, and "fine" the same times 10^14:
-- sum(fine) // count(*) orders means exactly in groups of up to ten million prices.
WITH records AS (
    SELECT
        * EXCLUDE (standard_text, dot_text, number),
        IF(regexp_full_match(standard_text, number), TRY_CAST(standard_text AS DECIMAL(12, 4)), NULL) AS price,
        IF(regexp_full_match(dot_text, number), TRY_CAST(dot_text AS DECIMAL(12, 4)), NULL) AS dot_price,
        IF(
            regexp_full_match(collected_on, '\d\d/\d\d/(19|20)\d\d'),
            try_strptime(collected_on, '%d/%m/%Y')::DATE,
            NULL
        ) AS collected_date
    FROM (
        SELECT
            source_file,
            loaded_at,
            nullif(COLUMNS(* EXCLUDE (source_file, loaded_at)), '') AS "\0",
            regexp_replace(
                replace(replace(sale_price, 'R$', ''), ',', '.'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
            ) AS standard_text,
            regexp_replace(regexp_replace(sale_price, '[R$]', '', 'g'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS dot_text,
            '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
        FROM price_rows
    )
),
prices AS (
    SELECT *, (price * 10000)::HUGEINT AS ticks, ticks * 100000000000000 AS fine FROM records WHERE price IS NOT NULL
),
dated_prices AS (
    SELECT
        *,
        date_trunc('month', collected_date)::DATE AS month_start,
        date_trunc('week', collected_date)::DATE AS week_start
    FROM prices
    WHERE collected_date IS NOT NULL
),
main_fuels (product, product_no) AS (
    VALUES ('GASOLINA', 1), ('ETANOL', 2), ('DIESEL', 3), ('DIESEL S10', 4)
),
csv_uploads AS (
    SELECT
        *,
        lag(upload_id) OVER arrival AS previous_id,
        lead(upload_id) OVER arrival IS NULL AS is_current
    FROM uploads
    WHERE ends_with(file_name, '.csv')
    WINDOW arrival AS (PARTITION BY file_name ORDER BY uploaded_at, upload_id)
),
lines AS (
    SELECT
        upload_id,
        line_no,
        line_text AS stored_text,
        line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_first,
        IF(is_first, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM upload_lines
),
-- Every line twice: split with quotes honored, and split at every semicolon.
split_lines AS (
    SELECT
        *,
        true AS honors_quotes,
        [
            IF(regexp_full_match(field, '"([^"]|"")*";'), replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(text || ';', '"(?:[^"]|"")*";|[^;]*;')
        ] AS fields
    FROM lines
    UNION ALL
    SELECT *, false, string_split(text, ';') FROM lines
),
parsed_lines AS (
    SELECT
        *,
        nullif(fields[2], '') AS state,
        nullif(fields[3], '') AS city,
        nullif(fields[4], '') AS station,
        nullif(fields[9], '') AS neighborhood,
        nullif(fields[11], '') AS product,
        nullif(fields[16], '') AS brand,
        regexp_replace(
            replace(replace(fields[13], 'R$', ''), ',', '.'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ) AS standard_text,
        regexp_replace(regexp_replace(fields[13], '[R$]', '', 'g'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS dot_text,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
        IF(regexp_full_match(standard_text, number), TRY_CAST(standard_text AS DECIMAL(12, 4)), NULL) AS price,
        IF(regexp_full_match(dot_text, number), TRY_CAST(dot_text AS DECIMAL(12, 4)), NULL) AS dot_price,
        bool_or(
            is_first AND list_select(fields, [2, 3, 4, 9, 11, 13, 16]) IS NOT DISTINCT FROM
                ['Estado - Sigla', 'Municipio', 'Revenda', 'Bairro', 'Produto', 'Valor de Venda', 'Bandeira']
        ) OVER (PARTITION BY upload_id, honors_quotes) AS has_header
    FROM split_lines
),
lines_by_header AS (
    SELECT * FROM parsed_lines JOIN csv_uploads USING (upload_id) WHERE honors_quotes AND has_header AND NOT is_first
),
lines_by_position AS (
    SELECT *
    FROM parsed_lines JOIN csv_uploads USING (upload_id)
    WHERE is_current AND NOT honors_quotes
    QUALIFY text <> first_value(text) OVER (ORDER BY file_name, line_no)
),
landed AS (
    SELECT
        *,
        regexp_replace(file_path, '(^|/)[^/]*$', '') AS folder,
        ends_with(file_path, '.csv') OR ends_with(file_path, '.zip') AS is_finished,
        ends_with(file_path, '.part') AS is_unfinished,
        bool_or(is_unfinished) OVER (PARTITION BY folder) AS is_busy
    FROM landing_files
)
