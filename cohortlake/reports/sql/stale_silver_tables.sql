WITH paths AS (SELECT *, string_split(file_path, '/') AS parts FROM stored_files),
folders AS (
    SELECT parts[1] AS layer, parts[2] AS schema_name, parts[3] AS table_name,
        max(modified_at) AS written
    FROM paths WHERE write_no IS NOT NULL AND len(parts) > 3 AND parts[-1] LIKE 'part-%.parquet'
    GROUP BY ALL
)
SELECT s.schema_name, s.table_name, s.written AS built_at, b.written AS source_at,
    CASE WHEN source_at IS NULL THEN 'no_source' WHEN built_at < source_at THEN 'stale' ELSE 'fresh'
    END AS freshness,
    CASE freshness
        WHEN 'stale' THEN (epoch_us(source_at) - epoch_us(built_at)) // 1000000
        WHEN 'fresh' THEN 0
    END AS behind_seconds
FROM folders s
LEFT JOIN folders b
    ON b.layer = 'bronze' AND b.schema_name = s.schema_name AND b.table_name = 'members'
WHERE s.layer = 'silver'
