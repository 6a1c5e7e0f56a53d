WITH named AS (
    SELECT file_path, split_part(file_path, '/', -1) AS file_name,
        split_part(file_path, '/', -2) AS schema_name, split_part(file_name, '.', 1) AS table_name,
        'bronze/' || schema_name || '/' || table_name AS bronze_path
    FROM stored_files WHERE file_path LIKE 'raw/%'
)
SELECT *,
    CASE
        WHEN table_name = '' THEN 'no_name'
        WHEN count(*) OVER (PARTITION BY lower(bronze_path)) > 1 THEN 'collision'
        ELSE 'ok'
    END AS verdict
FROM named
