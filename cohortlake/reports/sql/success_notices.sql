SELECT dag_id, execution_date, '#monitoring' AS channel, 'Se ha actualizado la db' AS message,
    min(ended_at) AS published_at,
    strftime(execution_date - INTERVAL 5 HOUR, '%b-%d %H:%M:%S') AS local_time
FROM task_runs WHERE task_id = 'publish_serving' AND outcome = 'success'
GROUP BY dag_id, execution_date
