WITH islands AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY poll_seq)
      - row_number() OVER (PARTITION BY application_id, job_run_id, state ORDER BY poll_seq) AS island
  FROM {{shared/polls}}
  LEFT JOIN {{shared/outcomes}} USING (application_id, job_run_id)
  WHERE state <> '' AND (terminal_seq IS NULL OR poll_seq <= terminal_seq)
), spans AS (
  SELECT
    application_id, job_run_id, state, island,
    min(poll_seq) AS first_seq, count(*) AS polls, arg_min(polled_at, poll_seq) AS entered_at
  FROM islands
  GROUP BY ALL
)
SELECT
  application_id, job_run_id, (row_number() OVER timeline)::INT AS span_no, state, polls, entered_at,
  lead(entered_at) OVER timeline AS left_at,
  date_diff('microsecond', entered_at, left_at) / 1e6 AS seconds
FROM spans
WINDOW timeline AS (PARTITION BY application_id, job_run_id ORDER BY first_seq)
