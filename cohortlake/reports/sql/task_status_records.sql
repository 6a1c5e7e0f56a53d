WITH attempts AS (
    SELECT DISTINCT attempt_id, notebook,
        if(json_valid(response_json), response_json, NULL) AS response,
        if(json_valid(context_json), context_json, NULL) AS context
    FROM task_runs WHERE response_json IS NOT NULL
)
SELECT attempt_id, coalesce(json_extract(response, 'status')::VARCHAR = 'true', false) AS status,
    if(json_type(response, 'message') = 'VARCHAR', response ->> 'message', NULL) AS message,
    notebook,
    if(json_type(context, '$.tags.opId') = 'VARCHAR', context ->> '$.tags.opId', NULL) AS job_id,
    json_object('status', status, 'message', message, 'notebook', notebook, 'job_id', job_id)
        ::VARCHAR AS record_json
FROM attempts
