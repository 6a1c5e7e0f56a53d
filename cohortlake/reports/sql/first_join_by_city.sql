WITH firsts AS (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY ALL)
SELECT *, year(joined)::INT AS anio, month(joined)::INT AS mes FROM firsts
