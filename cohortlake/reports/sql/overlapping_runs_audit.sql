WITH attempts AS (
    SELECT *, outcome IS NOT DISTINCT FROM 'running' AND ended_at IS NULL AND NOT EXISTS (
        FROM task_runs later
        WHERE (later.dag_id, later.execution_date, later.task_id)
            = (own.dag_id, own.execution_date, own.task_id) AND later.try_number > own.try_number
    ) AS is_open
    FROM task_runs own
),
runs AS (
    SELECT dag_id, execution_date, min(started_at) AS started_at, max(ended_at) AS last_end,
        bool_or(is_open) AS is_open
    FROM attempts GROUP BY ALL HAVING count(started_at) > 0
),
compared AS (
    SELECT run.dag_id, run.execution_date, run.started_at,
        if(run.is_open, NULL, run.last_end) AS ended_at,
        max(earlier.last_end) FILTER (earlier.last_end > run.started_at) AS busy_until,
        bool_or(earlier.is_open AND earlier.started_at <= run.started_at) AS follows_open_run
    FROM runs run JOIN runs earlier
        ON earlier.dag_id = run.dag_id AND earlier.execution_date < run.execution_date
    GROUP BY ALL
)
SELECT * EXCLUDE (follows_open_run),
    (epoch_us(busy_until) - epoch_us(started_at)) / 1e6 AS early_seconds, follows_open_run
FROM compared WHERE busy_until IS NOT NULL OR follows_open_run
