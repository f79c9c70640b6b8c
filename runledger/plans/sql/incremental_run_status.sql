SELECT
  application_id,
  job_run_id,
  status,
  finished_at,
  first(state ORDER BY date_trunc('week', received_at), poll_seq)
    FILTER (state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')) AS first_status,
  max(poll_seq) AS last_seq,
  last(state ORDER BY poll_seq) AS last_state,
  max(date_trunc('week', received_at))::DATE AS last_batch
FROM run_polls
LEFT JOIN {{shared/outcomes}} USING (application_id, job_run_id)
GROUP BY ALL
