WITH attempts AS (
    SELECT DISTINCT attempt_id, dag_id, task_id, try_number, outcome,
        epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM task_runs
),
tasks AS (
    SELECT dag_id, task_id, count(*) AS attempts,
        count(*) FILTER (try_number > 1) AS retries,
        count(*) FILTER (outcome = 'failed') AS failures,
        avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS longest_seconds,
        sum(micros) / 1e6 AS total_seconds
    FROM attempts GROUP BY ALL
)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY dag_id), 0) AS time_share
FROM tasks
