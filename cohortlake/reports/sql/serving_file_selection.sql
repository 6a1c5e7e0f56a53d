WITH paths AS (SELECT *, string_split(file_path, '/') AS parts FROM stored_files)
SELECT file_path, parts[2] AS schema_name, parts[3] AS table_name,
    if(len(parts) > 4, array_to_string(parts[4:-2], '/'), NULL) AS subfolder, size_bytes
FROM paths WHERE parts[1] = 'silver' AND len(parts) > 3 AND parts[-1] LIKE 'part-%.parquet'
