WITH firsts AS (SELECT city, member_id, year(min(joined))::INT AS anio FROM members GROUP BY ALL)
SELECT city, anio, count(member_id) AS count_member FROM firsts GROUP BY ALL
