SELECT
    upload_id,
    text AS line_text,
    file_name,
    previous_id,
    count(*) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after
FROM (
    SELECT csv_uploads.*, text, true AS is_after FROM csv_uploads JOIN lines USING (upload_id)
    UNION ALL
    SELECT csv_uploads.*, text, false FROM csv_uploads JOIN lines ON lines.upload_id = previous_id
)
WHERE previous_id IS NOT NULL
GROUP BY ALL
HAVING n_before <> n_after
