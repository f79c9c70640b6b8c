SELECT task_id, generate_subscripts(step_labels, 1) - 1 AS step_no, unnest(step_labels) AS label FROM task_runs
