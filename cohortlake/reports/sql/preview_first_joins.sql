WITH firsts AS (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY ALL)
SELECT row_number() OVER (ORDER BY city NULLS FIRST, member_id NULLS FIRST)::INT AS row_no, *,
    year(joined)::INT AS anio, month(joined)::INT AS mes
FROM firsts QUALIFY row_no <= 15
