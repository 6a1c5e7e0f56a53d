WITH firsts AS (
    SELECT country, state, city, member_id, year(min(joined))::INT AS anio
    FROM members WHERE state <> 'ca' AND city <> 'Chicago Park' GROUP BY ALL
)
SELECT country, state, city, anio, count(member_id) AS cont_members FROM firsts GROUP BY ALL
