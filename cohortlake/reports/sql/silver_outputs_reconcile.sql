WITH firsts AS (
    SELECT 'city' AS side, city, year(min(joined))::INT AS anio
    FROM members WHERE member_id IS NOT NULL GROUP BY city, member_id
    UNION ALL
    SELECT 'place', city, year(min(joined))::INT
    FROM members WHERE member_id IS NOT NULL AND state <> 'ca' AND city <> 'Chicago Park'
    GROUP BY country, state, city, member_id
)
SELECT city, anio, count(*) FILTER (side = 'city') AS city_count,
    count(*) FILTER (side = 'place') AS place_count, place_count - city_count AS difference
FROM firsts GROUP BY city, anio
