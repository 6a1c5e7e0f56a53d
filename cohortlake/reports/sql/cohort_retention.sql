WITH joins AS (
    SELECT city, member_id, year(joined)::INT AS active_year,
        min(active_year) OVER (PARTITION BY city, member_id) AS anio
    FROM members WHERE member_id IS NOT NULL AND joined IS NOT NULL
),
sized AS (
    SELECT *, count(DISTINCT member_id) OVER (PARTITION BY city, anio) AS cohort_size FROM joins
)
SELECT city, anio, active_year - anio AS years_later, cohort_size,
    count(DISTINCT member_id) AS active_members, active_members / cohort_size AS retention
FROM sized GROUP BY city, anio, active_year, cohort_size
