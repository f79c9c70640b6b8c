WITH runs AS {{shared/runs_with_status}}
SELECT
  run.application_id, run.job_run_id, run.task_id, run.step_no, run.submitted_at,
  min(ahead.finished_at) FILTER (ahead.status = 'SUCCESS') AS ready_at,
  CASE
    WHEN count(ahead.job_run_id) = 0 THEN 'never_submitted'
    WHEN ready_at IS NULL THEN 'never_succeeded'
    WHEN ready_at > run.submitted_at THEN 'succeeded_later'
  END AS previous_step
FROM runs run
LEFT JOIN runs ahead ON ahead.task_id = run.task_id AND ahead.step_no = run.step_no - 1
WHERE run.task_id IS NOT NULL AND run.step_no > 0
GROUP BY 1, 2, 3, 4, 5
HAVING previous_step IS NOT NULL
