WITH attempts AS (
    SELECT *, if(json_valid(response_json), response_json, NULL) AS response,
        count(*) FILTER (task_id = 'publish_serving' AND outcome = 'success')
            OVER (PARTITION BY dag_id, execution_date) > 0 AS published
    FROM task_runs
)
SELECT DISTINCT attempt_id, dag_id, execution_date, task_id,
    if(json_type(response, 'message') = 'VARCHAR', response ->> 'message', NULL) AS message,
    published
FROM attempts WHERE outcome = 'success' AND json_extract(response, 'status')::VARCHAR = 'false'
