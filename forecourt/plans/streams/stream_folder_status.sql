SELECT
    folder,
    CASE WHEN is_busy THEN 'busy' WHEN bool_or(is_finished) THEN 'ready' ELSE 'idle' END AS status,
    count(*) FILTER (is_unfinished) AS n_unfinished,
    count(*) FILTER (is_finished) AS n_finished,
    first(file_path ORDER BY modified_at DESC, file_path) FILTER (is_finished AND NOT is_busy) AS latest_path
FROM landed
GROUP BY folder, is_busy
