WITH RECURSIVE traced AS (
  SELECT task_id, started_at, task_id AS root_task_id, 0 AS depth
  FROM task_runs
  WHERE rerun_of IS NULL OR rerun_of NOT IN (SELECT task_id FROM task_runs)
  UNION ALL
  SELECT child.task_id, child.started_at, root_task_id, depth + 1
  FROM traced
  JOIN task_runs child ON child.rerun_of = traced.task_id
), families AS (
  SELECT root_task_id, count(*) AS attempts, max(started_at) AS last_started_at FROM traced GROUP BY ALL
)
SELECT task_id, root_task_id, depth, attempts, last_started_at
FROM task_runs
LEFT JOIN traced USING (task_id)
LEFT JOIN families USING (root_task_id)
