WITH records AS (
    SELECT *, trim(record_text, ' ') = '' AS is_blank,
        '(?s),("(?:[^"\\]|\\.?)*"?|[^,]*)' AS field,
        len(regexp_extract_all(',' || record_text, field))
            <> len(regexp_extract_all(',' || header_line, field)) AS is_ragged
    FROM raw_files LEFT JOIN raw_records USING (file_id)
)
SELECT dataset, file_name, count(record_id) AS records,
    count(*) FILTER (is_blank) AS blank_records,
    count(*) FILTER (contains(record_text, chr(10))) AS multiline_records,
    count(*) FILTER (file_format = 'csv' AND is_ragged AND NOT is_blank) AS ragged_records,
    coalesce(max(strlen(record_text)), 0)::INT AS longest_bytes
FROM records GROUP BY ALL
