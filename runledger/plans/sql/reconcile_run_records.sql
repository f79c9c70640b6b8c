WITH submitted AS (
  SELECT *, count(*) OVER (PARTITION BY task_id, step_no) AS submissions FROM {{shared/runs}}
), polled AS (
  SELECT application_id, job_run_id, count(DISTINCT poll_seq) AS poll_count FROM run_polls GROUP BY ALL
), archived AS (
  SELECT application_id, job_run_id, count(*) AS log_count FROM driver_logs GROUP BY ALL
)
SELECT
  application_id,
  job_run_id,
  coalesce(poll_count, 0) AS polls,
  coalesce(log_count, 0) AS logs,
  CASE
    WHEN submitted_at IS NULL THEN 'unregistered'
    WHEN poll_count IS NULL THEN 'never_polled'
    WHEN task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM task_runs) THEN 'unknown_task'
    WHEN task_id IS NOT NULL AND step_no IS NOT NULL AND submissions > 1 THEN 'double_submission'
    ELSE 'ok'
  END AS finding
FROM submitted
FULL JOIN polled USING (application_id, job_run_id)
FULL JOIN archived USING (application_id, job_run_id)
