WITH windows AS (
  SELECT workflow, task_name, schedule_time - to_hours(offset_hour) AS opens, schedule_time AS closes, success
  FROM task_runs
  JOIN {{task_rollup}} USING (task_id)
  WHERE schedule_time IS NOT NULL AND offset_hour > 0
), fences AS (
  SELECT workflow, task_name, opens, closes FROM windows WHERE success
  UNION ALL SELECT workflow, task_name, min(opens), min(opens) FROM windows GROUP BY ALL
  UNION ALL SELECT workflow, task_name, max(closes), max(closes) FROM windows GROUP BY ALL
), gaps AS (
  SELECT workflow, task_name, max(closes) OVER earlier AS gap_start, opens AS gap_end
  FROM fences
  WINDOW earlier AS (PARTITION BY workflow, task_name ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  QUALIFY gap_start < gap_end
)
SELECT workflow, task_name, gap_start, gap_end, count(*) FILTER (opens < gap_end AND closes > gap_start) AS attempts
FROM gaps
JOIN windows USING (workflow, task_name)
GROUP BY ALL
