SELECT
    file_name,
    line_no,
    CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN regexp_full_match(text, '[\pZ\t-\r\x85]*') THEN 'blank'
        WHEN len(fields) < 13 THEN 'short'
        WHEN fields[13] = 'Valor de Venda' THEN 'repeated_header'
        WHEN regexp_full_match(fields[13], '[\pZ\t-\r\x85]*') THEN 'no_price'
        ELSE 'bad_price'
    END AS reason,
    stored_text AS line_text
FROM parsed_lines JOIN csv_uploads USING (upload_id)
WHERE honors_quotes AND is_current AND NOT (has_header AND (is_first OR price IS NOT NULL))
