SELECT folder, file_path, size_bytes
FROM landed
WHERE is_finished AND NOT is_busy
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path) = 1
