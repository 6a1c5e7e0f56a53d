WITH header AS (
    SELECT file_id, dataset, file_name, unnest(string_split(header_line, ',')) AS name,
        generate_subscripts(string_split(header_line, ','), 1)::INT - 1 AS ordinal
    FROM raw_files WHERE file_format = 'csv'
),
named AS (
    SELECT *, if(count(*) OVER (PARTITION BY file_id, lower(name)) > 1, name || ordinal, name)
        AS column_name
    FROM header
),
records AS (
    SELECT file_id, [
        nullif(if(f LIKE '"%', f[2:-2], f), '')
        FOR f IN regexp_extract_all(',' || record_text, '(?s),("(?:[^"\\]|\\.?)*"?|[^,]*)', 1)
    ] AS fields
    FROM raw_records
),
cells AS (
    SELECT file_id, unnest(fields) AS cell, generate_subscripts(fields, 1) - 1 AS ordinal
    FROM records
)
SELECT dataset, file_name, named.ordinal, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS INT)) THEN 'int'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        WHEN count(try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE)) THEN 'date'
        WHEN count(try_strptime(cell, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) THEN 'timestamp'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(cell) AS filled_values
FROM named LEFT JOIN cells USING (file_id, ordinal) GROUP BY ALL
