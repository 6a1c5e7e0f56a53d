WITH delivered AS (
    SELECT DISTINCT message_id, sent_at::DATE AS sent_day,
        if(json_valid(payload), payload, NULL) AS doc
    FROM member_feed
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY sent_day) AS day_total
    FROM delivered WHERE json_type(doc) = 'OBJECT'
),
fields AS (SELECT *, unnest(json_keys(doc)) AS field_name FROM objects),
typed AS (SELECT *, json_type(doc, '/' || field_name) AS value_type FROM fields)
SELECT sent_day, field_name,
    CASE
        WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(value_type)
    END AS kind,
    count(*) AS messages, count(*) / max(day_total) AS share
FROM typed GROUP BY ALL
