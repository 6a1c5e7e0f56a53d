WITH firsts AS (
    SELECT country, state, city, member_id, year(min(joined))::INT AS anio FROM members
    WHERE member_id IS NOT NULL AND joined IS NOT NULL AND state <> 'ca' AND city <> 'Chicago Park'
    GROUP BY ALL
),
counts AS (SELECT anio, country, state, city, count(*) AS new_members FROM firsts GROUP BY ALL)
SELECT anio,
    row_number() OVER (
        PARTITION BY anio ORDER BY new_members DESC, country NULLS FIRST, state, city
    )::INT AS place_rank,
    country, state, city, new_members,
    new_members / sum(new_members) OVER (PARTITION BY anio) AS year_share
FROM counts QUALIFY place_rank <= 10
