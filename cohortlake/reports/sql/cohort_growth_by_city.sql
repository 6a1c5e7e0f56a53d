WITH firsts AS (
    SELECT city, member_id, year(min(joined)) AS anio FROM members
    WHERE city IS NOT NULL AND member_id IS NOT NULL AND joined IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT city, unnest(generate_series(min(anio), (SELECT max(anio) FROM firsts))) AS anio
    FROM firsts GROUP BY city
),
series AS (
    SELECT city, anio::INT AS anio, count(member_id) AS new_members
    FROM calendar LEFT JOIN firsts USING (city, anio) GROUP BY ALL
)
SELECT *, sum(new_members) OVER years::BIGINT AS total_members,
    (new_members - lag(new_members) OVER years) / nullif(lag(new_members) OVER years, 0) AS growth
FROM series WINDOW years AS (PARTITION BY city ORDER BY anio)
