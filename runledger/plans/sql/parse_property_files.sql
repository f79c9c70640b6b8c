WITH numbered AS (
  SELECT
    uri,
    modified_at,
    regexp_replace(unnest(string_split(content, chr(10))), '^[\s\v]+|[\s\v]+$', '', 'g') AS line,
    generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_no
  FROM property_files
)
SELECT
  uri,
  modified_at,
  regexp_replace(line, '[\s\v]*[=:].*', '') AS key,
  regexp_extract(line, '[=:][\s\v]*(.*)', 1) AS value,
  line_no
FROM numbered
WHERE key <> '' AND line[1] NOT IN ('#', '!')
QUALIFY line_no = max(line_no) OVER (PARTITION BY uri, modified_at, key)
