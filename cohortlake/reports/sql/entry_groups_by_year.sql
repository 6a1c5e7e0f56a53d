WITH entries AS (
    SELECT city, group_id, year(joined)::INT AS anio FROM members
    WHERE member_id IS NOT NULL AND joined IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, member_id ORDER BY joined, group_id NULLS LAST
    ) = 1
)
SELECT group_id, anio, count(*) AS first_joins, count(DISTINCT city) AS cities
FROM entries GROUP BY ALL
