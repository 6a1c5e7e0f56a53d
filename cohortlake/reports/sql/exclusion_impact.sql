SELECT country,
    CASE
        WHEN state = 'ca' THEN 'excluded_state'
        WHEN city = 'Chicago Park' THEN 'excluded_city'
        WHEN state IS NULL THEN 'null_state'
        WHEN city IS NULL THEN 'null_city'
        ELSE 'kept'
    END AS verdict,
    count(*) AS row_count, count(DISTINCT member_id) AS member_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS row_share
FROM members GROUP BY country, verdict
