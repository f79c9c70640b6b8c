WITH daily AS (
  SELECT *, unnest(range(date_trunc('day', submitted_at)::TIMESTAMP, finished_at, INTERVAL 1 DAY)) AS midnight
  FROM {{shared/runs_with_status}}
  WHERE finished_at > submitted_at
), changes AS (
  SELECT application_id, midnight, greatest(submitted_at, midnight) AS moment, 1 AS change FROM daily
  UNION ALL
  SELECT application_id, midnight, least(finished_at, midnight + INTERVAL 1 DAY), -1 FROM daily
), levels AS (
  SELECT application_id, midnight, moment, sum(sum(change)) OVER sweep AS active, lead(moment) OVER sweep AS next_moment
  FROM changes
  GROUP BY application_id, midnight, moment
  WINDOW sweep AS (PARTITION BY application_id, midnight ORDER BY moment)
)
SELECT
  application_id,
  midnight::DATE AS day,
  max(active)::BIGINT AS peak_runs,
  first(moment ORDER BY active DESC, moment) AS peak_at,
  sum(date_diff('microsecond', moment, next_moment)) / 1e6 AS busy_seconds
FROM levels
WHERE active > 0
GROUP BY ALL
