WITH firsts AS (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY ALL),
monthly AS (
    SELECT city, year(joined)::INT AS anio, month(joined)::INT AS mes,
        count(member_id) AS count_member
    FROM firsts GROUP BY ALL
)
SELECT *, count_member / nullif(sum(count_member) OVER (PARTITION BY city, anio), 0) AS year_share
FROM monthly
