SELECT job_run_id, application_id, state, polled_at FROM run_polls
