SELECT
  *,
  regexp_extract(line, '^(?:Caused by: )?([\w$.]*)', 1) AS exception_class,
  CASE WHEN regexp_matches(line, '^(?:Caused by: )?[\w$.]*: ')
    THEN regexp_extract(line, '^(?:Caused by: )?[\w$.]*: (.*)', 1) END AS message
FROM {{shared/stderr_lines}}
WHERE regexp_full_match(line, '(Caused by: )?[\w$.]*(Exception|Error)(: .*)?')
