WITH messages AS (SELECT message_id, if(json_valid(payload), payload, NULL) AS doc FROM member_feed)
SELECT message_id,
    try_cast(regexp_extract(doc ->> 'member_id', '^[+-]?\d+$') AS BIGINT) AS member_id,
    doc ->> 'city' AS city, doc ->> 'state' AS state, doc ->> 'country' AS country,
    try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S') AS joined,
    doc ->> '$.profile.name' AS member_name,
    try_cast(regexp_extract(doc ->> '$.profile.visits', '^[+-]?\d+$') AS INT) AS visits
FROM messages
