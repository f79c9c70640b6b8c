WITH paired AS (
  SELECT
    *,
    poll_seq - lag(poll_seq) OVER run - 1 AS lost,
    polled_at < lag(polled_at) OVER run AS reversed,
    received_at < lag(received_at) OVER run AS overtook
  FROM (SELECT *, count(*) AS copies FROM run_polls GROUP BY ALL)
  WINDOW run AS (PARTITION BY application_id, job_run_id ORDER BY poll_seq)
)
SELECT
  application_id,
  polled_at::DATE AS poll_date,
  sum(copies)::BIGINT AS raw_rows,
  count(*) AS polls,
  count(*) FILTER (state IS NULL OR state = '') AS blank_states,
  count(*) FILTER (received_at > polled_at + INTERVAL 10 MINUTE) AS late_polls,
  coalesce(sum(lost), 0)::BIGINT AS lost_polls,
  count(*) FILTER (reversed) AS clock_reversals,
  count(*) FILTER (overtook) AS overtakes
FROM paired
GROUP BY ALL
