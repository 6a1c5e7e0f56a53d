SELECT DISTINCT attempt_id, dag_id, task_id,
    strftime(execution_date - INTERVAL 5 HOUR, '%b-%d %H:%M:%S') AS local_time,
    concat_ws(chr(10), ':x: Task Failed.', '*Task*: ' || task_id, '*Dag*: ' || dag_id,
        '*Execution Time*: ' || local_time, concat('<', log_url, '|*Logs*>')) AS alert_text
FROM task_runs WHERE outcome = 'failed'
