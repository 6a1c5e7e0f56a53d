WITH firsts AS (
    SELECT m.country, category, member_id, year(min(joined))::INT AS anio
    FROM members m LEFT JOIN interest_groups g ON m.group_id = g.group_id AND category IS NOT NULL
    WHERE member_id IS NOT NULL GROUP BY ALL
)
SELECT country, category, anio, count(*) AS new_members FROM firsts GROUP BY ALL
