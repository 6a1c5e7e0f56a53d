WITH levels AS (
    SELECT unnest(['all', 'country', 'state', 'city']) AS geo_level, *
    FROM members WHERE member_id IS NOT NULL
),
firsts AS (
    SELECT geo_level, if(geo_level = 'all', NULL, country) AS country,
        if(geo_level IN ('state', 'city'), state, NULL) AS state,
        if(geo_level = 'city', city, NULL) AS city, member_id, year(min(joined))::INT AS anio
    FROM levels GROUP BY ALL
)
SELECT geo_level, country, state, city, anio, count(*) AS new_members FROM firsts GROUP BY ALL
