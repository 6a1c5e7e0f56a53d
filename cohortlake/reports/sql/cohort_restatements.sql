WITH deliveries AS (SELECT DISTINCT delivery_no FROM members),
states AS (
    SELECT d.delivery_no, city, member_id, year(min(joined))::INT AS new_year,
        year(min(joined) FILTER (m.delivery_no < d.delivery_no))::INT AS old_year,
        min(m.delivery_no) < d.delivery_no AS was_known,
        NOT was_known OR new_year IS DISTINCT FROM old_year AS has_changed
    FROM deliveries d JOIN members m ON m.delivery_no <= d.delivery_no
    WHERE member_id IS NOT NULL GROUP BY d.delivery_no, city, member_id
),
entries AS (
    SELECT delivery_no, city, new_year AS anio, has_changed::INT AS gain, 0 AS loss, 1 AS present
    FROM states
    UNION ALL
    SELECT delivery_no, city, old_year, 0, 1, 0 FROM states WHERE was_known AND has_changed
)
SELECT delivery_no, city, anio, sum(gain)::BIGINT AS gained, sum(loss)::BIGINT AS lost,
    sum(present)::BIGINT AS count_after
FROM entries GROUP BY ALL HAVING gained + lost > 0
