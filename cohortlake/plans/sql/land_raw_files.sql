SELECT dataset, file_name, 'raw/' || replace(dataset, '/', '_') AS folder,
    coalesce(sum(len(string_split(record_text, chr(10)))), 0)::BIGINT AS data_lines,
    coalesce(sum(strlen(record_text) + 1), 0)::BIGINT AS data_bytes
FROM raw_files LEFT JOIN raw_records USING (file_id)
GROUP BY ALL
