SELECT
  *,
  string_split(temp_prefix, '/')[3] AS bucket_name,
  coalesce(array_to_string(string_split(temp_prefix, '/')[4:], '/'), '')
    || 'sql_template_' || strftime(submitted_at, '%Y%m%d%H%M%S') || '.py' AS object_key
FROM {{shared/runs}}
WHERE kind = 'sql' AND len(string_split(temp_prefix, '/')) >= 3
