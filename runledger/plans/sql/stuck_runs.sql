WITH last_polls AS (
  SELECT * FROM run_polls QUALIFY row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY poll_seq DESC) = 1
)
SELECT
  application_id,
  job_run_id,
  date_diff('microsecond', submitted_at, present) / 1e6 AS age_seconds,
  state AS last_state,
  polled_at AS last_polled_at,
  CASE
    WHEN polled_at IS NULL THEN 'never_polled'
    WHEN polled_at < present - INTERVAL 60 SECOND THEN 'abandoned'
    ELSE 'still_polled'
  END AS diagnosis
FROM (SELECT *, (SELECT max(polled_at) FROM run_polls) AS present FROM {{shared/runs_with_status}})
LEFT JOIN last_polls USING (application_id, job_run_id)
WHERE status IS NULL AND submitted_at < present - INTERVAL 1 HOUR
