WITH tokens AS (
  SELECT application_id, job_run_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
  FROM (
    SELECT *, regexp_extract_all(
      sql_text, $$(?s)'(?:[^'\\]|\\.?)*'?|"(?:[^"\\]|\\.?)*"?|`[^`]*`?|--[^\n]*|/\*.*?(?:\*/|\z)|\w+|.$$
    ) AS found
    FROM {{shared/runs}}
  )
), pieces AS (
  SELECT application_id, job_run_id, piece, string_agg(token, '' ORDER BY place) AS text
  FROM (SELECT *, count(*) FILTER (token = ';') OVER (PARTITION BY application_id, job_run_id ORDER BY place) AS piece FROM tokens)
  WHERE token <> ';'
  GROUP BY ALL
  HAVING bool_or(NOT regexp_matches(token, '^(--|/\*|[\s\v])'))
)
SELECT
  application_id,
  job_run_id,
  (row_number() OVER (PARTITION BY application_id, job_run_id ORDER BY piece))::INT AS statement_no,
  regexp_replace(text, '^[\s\v]+|[\s\v]+$', '', 'g') AS statement
FROM pieces
