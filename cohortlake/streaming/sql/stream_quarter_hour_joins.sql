WITH delivered AS (
    SELECT DISTINCT message_id, sent_at, if(json_valid(payload), payload, NULL) AS doc
    FROM member_feed
)
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS slot_start,
    if(json_type(doc, 'country') = 'VARCHAR', doc ->> 'country', NULL) AS country,
    count(*) AS messages,
    count(*) FILTER (
        try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S') < sent_at - INTERVAL 24 HOUR
    ) AS backdated
FROM delivered WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
