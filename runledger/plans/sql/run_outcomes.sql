SELECT
  application_id,
  job_run_id,
  status,
  finished_at,
  status IS NOT DISTINCT FROM 'SUCCESS' AS success,
  count(*) FILTER (terminal_seq IS NULL OR poll_seq <= terminal_seq) AS polls_needed
FROM {{shared/polls}}
LEFT JOIN {{shared/outcomes}} USING (application_id, job_run_id)
GROUP BY ALL
