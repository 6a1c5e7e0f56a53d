WITH messages AS (
    SELECT DISTINCT message_id, sent_at, if(json_valid(payload), payload, NULL) AS doc
    FROM member_feed
),
checked AS (
    SELECT *, try_cast(regexp_extract(doc ->> 'member_id', '^[+-]?\d+$') AS BIGINT) AS member_id,
        try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S') AS joined,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (doc ->> 'member_id') IS NOT NULL AND member_id IS NULL THEN 'bad_member_id'
            WHEN (doc ->> 'joined') IS NOT NULL AND joined IS NULL THEN 'bad_joined'
        END AS reason
    FROM messages
)
SELECT message_id, sent_at, 'bronze' AS destination, reason, member_id,
    if(json_type(doc, 'city') = 'VARCHAR', doc ->> 'city', NULL) AS city, joined
FROM checked WHERE reason IS NULL
UNION ALL
SELECT message_id, sent_at, 'quarantine', reason, NULL, NULL, NULL
FROM checked WHERE reason IS NOT NULL
