SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS newest_at,
    'Se han cargado Sactisfactoria mente los archivos: '
        || string_agg(file_path, E', \n ' ORDER BY file_path) AS message
FROM stored_files WHERE file_path LIKE 'raw/%' GROUP BY folder
