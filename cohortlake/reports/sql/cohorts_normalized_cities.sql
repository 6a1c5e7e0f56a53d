WITH firsts AS (
    SELECT nullif(trim(regexp_replace(lower(nfc_normalize(city)), '[ \t\r\n]+', ' ', 'g'), ' '), '')
            AS city_key,
        member_id, year(min(joined))::INT AS anio
    FROM members GROUP BY ALL
)
SELECT city_key, anio, count(member_id) AS count_member FROM firsts GROUP BY ALL
