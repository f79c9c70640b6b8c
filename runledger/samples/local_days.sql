-- Events per calendar day in the job's time zone. The stored times are in UTC.
SELECT
  CAST(convert_timezone('UTC', current_timezone(), ts) AS DATE) AS local_date,
  count(*) AS event_count,
  count(DISTINCT user_id) AS users,
  min(ts) AS first_ts
FROM events
WHERE ts IS NOT NULL
GROUP BY local_date
