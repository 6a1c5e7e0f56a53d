WITH listed AS (SELECT group_id, unnest(topics) AS topic FROM interest_groups),
firsts AS (
    SELECT topic, member_id, year(min(joined))::INT AS anio
    FROM members JOIN listed USING (group_id)
    WHERE member_id IS NOT NULL AND topic IS NOT NULL GROUP BY ALL
)
SELECT topic, anio, count(*) AS new_members FROM firsts GROUP BY ALL
