SELECT
  zone.job_name,
  (ts + to_hours(zone.hours))::DATE AS local_date,
  count(*) AS event_count,
  count(DISTINCT user_id) AS users,
  min(ts) AS first_ts
FROM events, (VALUES ('east', 8), ('west', -5), ('plain', 0)) AS zone(job_name, hours)
WHERE ts IS NOT NULL
GROUP BY ALL
