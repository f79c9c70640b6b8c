SELECT regexp_replace(line[19:], '\d+', '#', 'g') AS pattern, count(*) AS estimated_count
FROM {{shared/stderr_lines}}
WHERE regexp_matches(line, '^\d\d/\d\d/\d\d \d\d:\d\d:\d\d (DEBUG|INFO|WARN|ERROR) [\w$.]+: ')
GROUP BY pattern
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
