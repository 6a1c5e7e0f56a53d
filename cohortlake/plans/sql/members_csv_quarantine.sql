WITH records AS (
    SELECT record_id, dataset, record_text, string_split(header_line, ',') AS names,
        regexp_extract_all(',' || record_text, '(?s),("(?:[^"\\]|\\.?)*"?|[^,]*)', 1) AS fields,
        trim(fields[list_position(names, 'member_id')], '"') AS member_id,
        trim(fields[list_position(names, 'joined')], '"') AS joined
    FROM raw_files JOIN raw_records USING (file_id)
    WHERE file_name = 'members.csv' AND file_format = 'csv' AND trim(record_text, ' ') <> ''
)
SELECT record_id, dataset,
    CASE
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN member_id <> '' AND try_cast(regexp_extract(member_id, '^[+-]?\d+$') AS BIGINT) IS NULL
            THEN 'bad_member_id'
        WHEN joined <> '' AND try_strptime(joined, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_joined'
    END AS reason,
    len(fields)::INT AS field_count, record_text
FROM records WHERE reason IS NOT NULL
