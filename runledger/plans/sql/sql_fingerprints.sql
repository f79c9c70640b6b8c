WITH masked AS (
  SELECT *, coalesce(array_to_string([
    CASE WHEN token[1] IN ('''', '"') THEN '?' WHEN token[:2] IN ('--', '/*') THEN ' ' ELSE token END
    FOR token IN regexp_extract_all(sql_text, $$(?s)'(?:[^'\\]|\\.?)*'?|"(?:[^"\\]|\\.?)*"?|--[^\n]*|/\*.*?(?:\*/|\z)|\w+|.$$)
  ], ''), '') AS text
  FROM {{shared/runs}}
  WHERE sql_text IS NOT NULL
)
SELECT
  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    .regexp_replace('(^|[^\w.])\d[\w.]*', '\1?', 'g')
    .regexp_replace('[\s\v]+', ' ', 'g')
    .regexp_replace('^ | $', '', 'g')
    .regexp_replace('\?( *, *\?)+', '?', 'g') AS fingerprint,
  count(*) AS runs,
  count(DISTINCT sql_text) AS variants,
  count(DISTINCT job_name) AS jobs
FROM masked
GROUP BY ALL
