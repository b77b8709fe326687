SELECT task_run_id, task_name, task_timestamp, task_status, task_notes,
  row_number() OVER (ORDER BY task_timestamp DESC NULLS FIRST, task_run_id ASC NULLS FIRST, task_name ASC NULLS FIRST,
  task_status ASC NULLS FIRST, task_notes ASC NULLS FIRST) AS position
FROM task_heartbeats
