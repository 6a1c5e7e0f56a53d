WITH records AS (
    SELECT dataset, string_split(header_line, ',') AS names, [
        nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(',' || record_text, '(?s),("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS fields
    FROM raw_files JOIN raw_records USING (file_id)
    WHERE file_name = 'groups.csv' AND file_format = 'csv' AND trim(record_text, ' ') <> ''
)
SELECT dataset,
    try_cast(regexp_extract(fields[list_position(names, 'group_id')], '^[+-]?\d+$') AS BIGINT)
        AS group_id,
    fields[list_position(names, 'group_name')] AS group_name,
    fields[list_position(names, 'category.name')] AS category,
    fields[list_position(names, 'city')] AS city,
    try_strptime(fields[list_position(names, 'created')], '%Y-%m-%d %H:%M:%S') AS created,
    fields[list_position(names, 'description')] AS description
FROM records
