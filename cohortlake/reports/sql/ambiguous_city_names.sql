WITH known AS (
    SELECT DISTINCT country, state, city, member_id FROM members
    WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND member_id IS NOT NULL
),
cities AS (
    SELECT city, count(DISTINCT (country, state)) AS places,
        count(DISTINCT member_id) AS members_merged, count(*) AS members_by_place
    FROM known GROUP BY city
),
largest AS (
    SELECT city, country AS main_country, state AS main_state, count(*) AS main_members
    FROM known GROUP BY city, country, state
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, country, state) = 1
)
SELECT * FROM cities JOIN largest USING (city) WHERE places > 1
