WITH cells AS (
    SELECT delivery_no, unnest(['member_id', 'city', 'state', 'country', 'joined']) AS column_name,
        unnest([member_id::VARCHAR, city, state, country, joined::VARCHAR]) AS cell
    FROM members
),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY delivery_no, column_name, cell) AS uses FROM cells
)
SELECT delivery_no, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(uses) AS top_count
FROM counted GROUP BY ALL
