SELECT application_id, job_run_id, state AS status, polled_at AS finished_at, poll_seq AS terminal_seq
FROM run_polls
WHERE state IN ('SUCCESS', 'FAILED', 'CANCELLING', 'CANCELLED')
QUALIFY row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY poll_seq) = 1
