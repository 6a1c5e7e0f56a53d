WITH firsts AS (
    SELECT city, member_id, year(min(joined)) AS anio FROM members
    WHERE city IS NOT NULL AND member_id IS NOT NULL
    GROUP BY ALL HAVING anio BETWEEN 2018 AND 2022
),
calendar AS (SELECT city, unnest(generate_series(2018, 2022)) AS anio FROM firsts GROUP BY city),
points AS (
    SELECT city, anio - 2023 AS x, count(member_id) AS y
    FROM calendar LEFT JOIN firsts USING (city, anio) GROUP BY ALL
)
SELECT city, sum(y)::BIGINT AS history_members,
    regr_slope(y, x)::DECIMAL(18, 1)::DOUBLE AS slope,
    greatest(regr_intercept(y, x), 0)::DECIMAL(18, 1)::DOUBLE AS forecast
FROM points GROUP BY city
