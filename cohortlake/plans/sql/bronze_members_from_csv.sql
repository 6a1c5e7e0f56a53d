WITH lines AS (
    SELECT dataset, string_split(header_line, ',') AS names,
        unnest(string_split(record_text, chr(10))) AS line
    FROM raw_files JOIN raw_records USING (file_id)
    WHERE file_name = 'members.csv' AND file_format = 'csv'
),
records AS (
    SELECT dataset, names, [
        nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS fields
    FROM lines WHERE trim(line, ' ') <> ''
)
SELECT dataset,
    try_cast(regexp_extract(fields[list_position(names, 'member_id')], '^[+-]?\d+$') AS BIGINT)
        AS member_id,
    try_cast(regexp_extract(fields[list_position(names, 'group_id')], '^[+-]?\d+$') AS BIGINT)
        AS group_id,
    fields[list_position(names, 'city')] AS city,
    fields[list_position(names, 'state')] AS state,
    fields[list_position(names, 'country')] AS country,
    try_strptime(fields[list_position(names, 'joined')], '%Y-%m-%d %H:%M:%S') AS joined
FROM records
