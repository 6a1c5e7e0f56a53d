WITH paths AS (SELECT *, string_split(file_path, '/') AS parts FROM stored_files),
files AS (
    SELECT *, max(write_no) OVER (PARTITION BY parts[1:3]) AS current_write FROM paths
    WHERE parts[1] IN ('bronze', 'silver') AND len(parts) > 3 AND parts[-1] LIKE 'part-%.parquet'
)
SELECT parts[1] AS layer, parts[2] AS schema_name, parts[3] AS table_name, current_write,
    count(*) FILTER (write_no = current_write) AS current_files,
    count(*) FILTER (write_no < current_write) AS superseded_files,
    count(*) FILTER (write_no IS NULL) AS untracked_files,
    coalesce(sum(size_bytes) FILTER (write_no < current_write), 0)::BIGINT AS superseded_bytes
FROM files GROUP BY ALL
