SELECT DISTINCT * FROM job_runs
