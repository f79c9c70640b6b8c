WITH polls AS {{shared/polls}}, intervals AS (
  SELECT application_id, date_diff('microsecond', earlier.polled_at, later.polled_at) / 1e6 AS seconds
  FROM polls earlier
  JOIN (SELECT * REPLACE (poll_seq - 1 AS poll_seq) FROM polls) later USING (application_id, job_run_id, poll_seq)
)
SELECT
  application_id,
  count(*) AS intervals,
  median(seconds) AS median_seconds,
  mad(seconds) AS mad_seconds,
  count(*) FILTER (seconds > 20) AS slow_intervals
FROM intervals
GROUP BY ALL
