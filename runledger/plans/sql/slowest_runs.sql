SELECT
  application_id,
  (row_number() OVER (PARTITION BY application_id ORDER BY micros DESC, job_run_id))::INT AS place,
  job_run_id, job_name, status, seconds
FROM {{shared/runs_with_status}}
WHERE status IS NOT NULL
QUALIFY place <= 5
