WITH stored_polls AS (
  SELECT DISTINCT * FROM run_polls WHERE polled_at::DATE BETWEEN '2024-01-14' AND '2024-01-16'
  UNION ALL
  SELECT * FROM run_polls WHERE polled_at::DATE NOT BETWEEN '2024-01-14' AND '2024-01-16'
)
SELECT polled_at::DATE AS poll_date, application_id, count(*) AS stored_rows, count(DISTINCT job_run_id) AS runs
FROM stored_polls
GROUP BY ALL
