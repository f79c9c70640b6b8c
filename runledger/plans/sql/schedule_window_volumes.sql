WITH windows AS (
  SELECT task_id, schedule_time - to_hours(offset_hour) AS window_start, schedule_time
  FROM task_runs
  WHERE window_start IS NOT NULL
)
SELECT
  task_id,
  window_start,
  count(ts) AS event_count,
  count(*) FILTER (event_type = 'error') AS error_count,
  max(ts) AS last_event_at
FROM windows
LEFT JOIN events ON ts >= window_start AND ts < schedule_time
GROUP BY ALL
