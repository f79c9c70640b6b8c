SELECT
  application_id,
  job_run_id,
  job_name,
  seconds,
  last_value(seconds) OVER recent AS previous_seconds,
  avg(seconds) OVER recent AS baseline_seconds,
  micros * count(*) OVER recent > 2 * sum(micros) OVER recent AS regressed
FROM {{shared/runs_with_status}}
WHERE status = 'SUCCESS'
WINDOW recent AS (
  PARTITION BY job_name ORDER BY submitted_at, application_id, job_run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 5
