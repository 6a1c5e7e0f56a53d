WITH published AS (
    SELECT DISTINCT dag_id, execution_date FROM task_runs
    WHERE task_id = 'publish_serving' AND outcome = 'success'
),
pairs AS (
    SELECT dag_id, execution_date AS gap_start,
        lead(execution_date) OVER (PARTITION BY dag_id ORDER BY execution_date) AS gap_end
    FROM published
)
SELECT *,
    len(range(time_bucket(INTERVAL 15 MINUTE, gap_start), gap_end, INTERVAL 15 MINUTE)) - 1
        AS missed_slots,
    (
        SELECT count(DISTINCT execution_date) FROM task_runs t
        WHERE t.dag_id = pairs.dag_id AND outcome = 'failed'
            AND execution_date > gap_start AND execution_date < gap_end
    ) AS failed_runs
FROM pairs WHERE missed_slots > 0
