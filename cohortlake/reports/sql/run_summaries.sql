WITH runs AS (
    SELECT dag_id, execution_date, count(DISTINCT attempt_id) AS attempts,
        count(DISTINCT attempt_id) FILTER (try_number > 1) AS retries,
        coalesce(list(task_id) FILTER (outcome = 'success'), []) AS finished,
        bool_or(outcome = 'failed') AS has_failed,
        floor((epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6)::BIGINT AS seconds
    FROM task_runs GROUP BY ALL
)
SELECT dag_id, execution_date, attempts, retries,
    [
        task FOR task IN [
            'create_database', 'create_schema', 'create_integration', 'land_files', 'load_bronze',
            'build_silver', 'create_stage', 'publish_serving', 'notify'
        ] IF NOT list_contains(finished, task)
    ][1] AS resume_task,
    CASE WHEN resume_task IS NULL THEN 'success' WHEN has_failed THEN 'failed' ELSE 'unfinished' END
        AS result,
    seconds AS duration_seconds, seconds > 900 AS overran
FROM runs
