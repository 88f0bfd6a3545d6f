SELECT
    upload_id,
    uploads.file_name,
    CASE
        WHEN is_current IS NULL THEN 'not_csv'
        WHEN NOT is_current THEN 'replaced'
        WHEN count(line_no) = 0 THEN 'empty'
        WHEN bool_or(has_header) THEN 'ok'
        ELSE 'bad_header'
    END AS status,
    count(line_no) AS n_lines,
    count(price) FILTER (NOT is_first) AS n_priced
FROM uploads
LEFT JOIN csv_uploads USING (upload_id)
LEFT JOIN (SELECT * FROM parsed_lines WHERE honors_quotes) USING (upload_id)
GROUP BY upload_id, uploads.file_name, is_current
