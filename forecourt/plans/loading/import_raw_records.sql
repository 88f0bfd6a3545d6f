SELECT
    file_name AS source_file,
    nullif(fields[1], '') AS region_code,
    nullif(fields[2], '') AS state,
    nullif(fields[3], '') AS city,
    nullif(fields[4], '') AS station,
    nullif(fields[5], '') AS tax_id,
    nullif(fields[6], '') AS street,
    nullif(fields[7], '') AS street_number,
    nullif(fields[8], '') AS address_note,
    nullif(fields[9], '') AS neighborhood,
    nullif(fields[10], '') AS postal_code,
    nullif(fields[11], '') AS product,
    nullif(fields[12], '') AS collected_on,
    nullif(fields[13], '') AS sale_price,
    nullif(fields[14], '') AS purchase_price,
    nullif(fields[15], '') AS price_unit,
    nullif(fields[16], '') AS brand,
    uploaded_at AS loaded_at
FROM lines_by_header
WHERE is_current
    AND NOT regexp_full_match(text, '[\pZ\t-\r\x85]*')
    AND list_select(fields, [2, 3, 4, 9, 11, 13, 16]) IS DISTINCT FROM
        ['Estado - Sigla', 'Municipio', 'Revenda', 'Bairro', 'Produto', 'Valor de Venda', 'Bandeira']
