WITH firsts AS (
    SELECT 'state_year' AS setting, country AS place_1, state AS place_2, member_id AS entity,
        min(joined) AS seen
    FROM members WHERE state <> 'ca' GROUP BY ALL
    UNION ALL
    SELECT 'country_month', country, NULL, member_id, min(joined) FROM members GROUP BY ALL
    UNION ALL
    SELECT 'group_city_year', state, city, group_id, min(created)
    FROM interest_groups WHERE city <> 'Chicago Park' GROUP BY ALL
)
SELECT setting, place_1, place_2, year(seen)::INT AS anio,
    if(setting = 'country_month', month(seen), NULL)::INT AS mes, count(entity) AS entities
FROM firsts GROUP BY ALL
