SELECT *, date_diff('microsecond', submitted_at, finished_at) AS micros, micros / 1e6 AS seconds
FROM {{shared/runs}}
LEFT JOIN {{shared/outcomes}} USING (application_id, job_run_id)
