WITH records AS (
    SELECT dataset, if(json_valid(record_text), record_text, NULL) AS doc
    FROM raw_files JOIN raw_records USING (file_id)
    WHERE file_name = 'members.json' AND file_format = 'json'
)
SELECT dataset,
    try_cast(regexp_extract(doc ->> 'member_id', '^[+-]?\d+$') AS BIGINT) AS member_id,
    try_cast(regexp_extract(doc ->> 'group_id', '^[+-]?\d+$') AS BIGINT) AS group_id,
    if(json_type(doc, 'city') = 'VARCHAR', doc ->> 'city', NULL) AS city,
    if(json_type(doc, 'state') = 'VARCHAR', doc ->> 'state', NULL) AS state,
    if(json_type(doc, 'country') = 'VARCHAR', doc ->> 'country', NULL) AS country,
    try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S') AS joined,
    try_cast(json_extract(doc, '$.geo.lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast(json_extract(doc, '$.geo.lon')::VARCHAR AS DOUBLE) AS lon
FROM records WHERE json_type(doc) = 'OBJECT'
