WITH finished AS (SELECT * FROM {{shared/runs_with_status}} WHERE status IS NOT NULL)
SELECT run.application_id, run.job_run_id, run.job_name, count(*) AS others_active, max(other.finished_at) AS clear_at
FROM finished run
JOIN finished other
  ON other.job_name = run.job_name AND other.submitted_at <= run.submitted_at AND run.submitted_at < other.finished_at
WHERE other.application_id <> run.application_id OR other.job_run_id <> run.job_run_id
GROUP BY ALL
