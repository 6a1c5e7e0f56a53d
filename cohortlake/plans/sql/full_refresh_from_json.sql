WITH records AS (
    SELECT dataset, if(json_valid(record_text), record_text, NULL) AS doc
    FROM raw_files JOIN raw_records USING (file_id)
    WHERE file_name = 'members.json' AND file_format = 'json' AND dataset NOT IN (
        SELECT dataset FROM raw_files WHERE file_name = 'members.csv' AND file_format = 'csv'
    )
),
firsts AS (
    SELECT dataset,
        if(json_type(doc, 'country') = 'VARCHAR', doc ->> 'country', NULL) AS country,
        if(json_type(doc, 'state') = 'VARCHAR', doc ->> 'state', NULL) AS state,
        if(json_type(doc, 'city') = 'VARCHAR', doc ->> 'city', NULL) AS city,
        try_cast(regexp_extract(doc ->> 'member_id', '^[+-]?\d+$') AS BIGINT) AS member_id,
        min(try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S')) AS joined
    FROM records WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
)
SELECT dataset, country, state, city, year(joined)::INT AS anio,
    count(member_id)::INT AS cont_members
FROM firsts WHERE state <> 'ca' AND city <> 'Chicago Park' GROUP BY ALL
