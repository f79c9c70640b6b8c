WITH flagged AS (
  SELECT *, regexp_extract(
    line, '^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (DEBUG|INFO|WARN|ERROR) ([\w$.]+): (.*)', ['clock', 'level', 'logger', 'text']
  ) AS header
  FROM {{shared/stderr_lines}}
), grouped AS (
  SELECT *, count(nullif(header.level, '')) OVER (PARTITION BY application_id, job_run_id ORDER BY line_no) AS record
  FROM flagged
)
SELECT
  application_id,
  job_run_id,
  min(line_no)::INT AS line_no,
  count(*)::INT AS line_count,
  max(try_strptime('20' || header.clock, '%Y/%m/%d %H:%M:%S')) AS logged_at,
  max(nullif(header.level, '')) AS level,
  max(nullif(header.logger, '')) AS logger,
  string_agg(if(header.level <> '', header.text, line), chr(10) ORDER BY grouped.line_no) AS message
FROM grouped
GROUP BY application_id, job_run_id, record
