WITH started AS (
  SELECT application_id, job_run_id, min(poll_seq) AS running_seq, arg_min(polled_at, poll_seq) AS running_at
  FROM run_polls
  WHERE state = 'RUNNING'
  GROUP BY ALL
)
SELECT
  application_id, job_run_id, submitted_at::DATE AS run_date, job_name, kind,
  scope, release_label, workflow, task_name, status,
  if(running_seq > terminal_seq, NULL, date_diff('microsecond', submitted_at, running_at) / 1e6) AS wait_seconds,
  seconds AS total_seconds
FROM {{shared/runs_with_status}}
LEFT JOIN started USING (application_id, job_run_id)
LEFT JOIN applications ON id = application_id
LEFT JOIN task_runs USING (task_id)
