WITH unsuccessful AS (
  SELECT task_id, string_agg(coalesce(label, ''), ', ' ORDER BY step_no) AS failed_steps
  FROM {{shared/planned_steps}}
  ANTI JOIN (FROM {{shared/runs_with_status}} WHERE status = 'SUCCESS') USING (task_id, step_no)
  GROUP BY task_id
)
SELECT task_id, failed_steps IS NULL AS success, failed_steps, (failed_steps IS NOT NULL)::INT AS exit_code
FROM task_runs
LEFT JOIN unsuccessful USING (task_id)
