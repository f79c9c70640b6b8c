SELECT
  application_id,
  submitted_at::DATE AS run_date,
  count(*) AS runs,
  count(DISTINCT job_name) AS jobs,
  count(*) FILTER (status = 'SUCCESS') AS succeeded,
  count(*) FILTER (status = 'FAILED') AS failed,
  count(*) FILTER (status IN ('CANCELLING', 'CANCELLED')) AS cancelled,
  count(*) FILTER (status IS NULL) AS unfinished,
  avg((status = 'SUCCESS')::INT) AS success_rate,
  avg(seconds) FILTER (status = 'SUCCESS') AS mean_seconds,
  max(seconds) FILTER (status = 'SUCCESS') AS max_seconds
FROM {{shared/runs_with_status}}
GROUP BY ALL
