WITH firsts AS (
    SELECT member_id, city, min(joined) AS joined FROM members
    WHERE member_id IS NOT NULL AND city IS NOT NULL AND joined IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT city AS from_city, lead(city) OVER stays AS to_city,
        epoch_us(lead(joined) OVER stays) - epoch_us(joined) AS micros
    FROM firsts WINDOW stays AS (PARTITION BY member_id ORDER BY joined, city)
)
SELECT from_city, to_city, count(*) AS movers, avg(micros) / 86400e6 AS mean_days
FROM moves WHERE to_city IS NOT NULL GROUP BY ALL
