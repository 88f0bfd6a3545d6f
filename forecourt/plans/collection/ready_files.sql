SELECT file_path, folder, right(file_path, 3) AS file_kind FROM landed WHERE is_finished AND NOT is_busy
