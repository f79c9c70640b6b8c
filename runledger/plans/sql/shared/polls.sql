SELECT DISTINCT * FROM run_polls
