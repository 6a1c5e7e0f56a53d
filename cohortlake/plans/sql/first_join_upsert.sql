WITH messages AS (SELECT if(json_valid(payload), payload, NULL) AS doc FROM member_feed),
fed AS (
    SELECT if(json_type(doc, 'city') = 'VARCHAR', doc ->> 'city', NULL) AS city,
        try_cast(regexp_extract(doc ->> 'member_id', '^[+-]?\d+$') AS BIGINT) AS member_id,
        min(try_strptime(doc ->> 'joined', '%Y-%m-%d %H:%M:%S')) AS joined
    FROM messages WHERE member_id IS NOT NULL GROUP BY ALL
),
exported AS (
    SELECT city, member_id, min(joined) AS joined
    FROM members WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(e.city, f.city) AS city, coalesce(e.member_id, f.member_id) AS member_id,
    least(e.joined, f.joined) AS joined,
    CASE
        WHEN e.member_id IS NULL THEN 'inserted'
        WHEN f.joined < coalesce(e.joined, 'infinity') THEN 'moved_earlier'
        ELSE 'unchanged'
    END AS change
FROM exported e FULL JOIN fed f ON e.member_id = f.member_id AND e.city IS NOT DISTINCT FROM f.city
