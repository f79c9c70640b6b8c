SELECT
  (ts::DATE + 1)::TIMESTAMP AS schedule_time,
  event_type,
  count(*) AS event_count,
  count(DISTINCT user_id) AS users,
  sum(value) FILTER (isfinite(value)) AS total_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
