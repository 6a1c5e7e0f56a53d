WITH marked AS (
    SELECT city, member_id, joined, EXISTS (
        FROM members AS own WHERE own.member_id = members.member_id AND member_status = 'blocked'
    ) AS is_erased
    FROM members
),
stored AS (
    SELECT city, year(joined)::INT AS anio, count(*) FILTER (is_erased) AS rows_erased,
        count(*) FILTER (NOT is_erased) AS rows_left
    FROM marked GROUP BY ALL
),
firsts AS (
    SELECT city, member_id, year(min(joined)) AS anio FROM marked WHERE NOT is_erased GROUP BY ALL
),
served AS (SELECT city, anio, count(member_id) AS count_member FROM firsts GROUP BY ALL)
SELECT a.*, coalesce(count_member, 0)::INT AS count_member
FROM stored AS a LEFT JOIN served AS b
    ON a.city IS NOT DISTINCT FROM b.city AND a.anio IS NOT DISTINCT FROM b.anio
