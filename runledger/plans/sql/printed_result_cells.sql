WITH grids AS (
  SELECT
    application_id,
    job_run_id,
    string_split(content, chr(10)) AS lines,
    regexp_extract(content, '(?m)^\+(-+\+)+$') AS border,
    list_position(lines, border) AS opening,
    lines[opening + 1] AS header,
    list_append(lines[opening + 3:], border) AS rest
  FROM driver_logs
  WHERE log_type = 'stdout'
), shaped AS (
  SELECT
    *,
    [line FOR line IN rest[:list_position(rest, border) - 1] IF length(line) = length(border)] AS kept,
    [place FOR place IN range(1, length(border) + 1) IF border[place] = '+'] AS corners
  FROM grids
  WHERE border <> '' AND length(header) = length(border) AND lines[opening + 2] = border
), cells AS (
  SELECT *, unnest(range(1, len(corners))) AS place
  FROM (SELECT application_id, job_run_id, header, corners, unnest(kept) AS line, generate_subscripts(kept, 1) AS n FROM shaped)
)
SELECT
  application_id,
  job_run_id,
  n::INT AS row_no,
  place::INT AS column_no,
  ltrim(header[corners[place] + 1:corners[place + 1] - 1], ' ') AS column_name,
  nullif(ltrim(line[corners[place] + 1:corners[place + 1] - 1], ' '), 'NULL') AS value
FROM cells
