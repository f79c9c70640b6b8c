SELECT
  application_id, job_run_id, status, finished_at,
  arg_max(state, poll_seq) AS final_status,
  arg_max(polled_at, poll_seq) AS final_polled_at
FROM run_polls
JOIN {{shared/outcomes}} USING (application_id, job_run_id)
WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')
GROUP BY ALL
HAVING replace(status, 'CANCELLING', 'CANCELLED') <> replace(final_status, 'CANCELLING', 'CANCELLED')
