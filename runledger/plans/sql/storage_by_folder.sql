WITH prefixes AS (
  SELECT *, left(object_key, unnest(range(length(object_key) + 1))) AS folder FROM (SELECT DISTINCT * FROM store_objects)
)
SELECT
  bucket_name,
  folder,
  (len(string_split(folder, '/')) - 1)::INT AS depth,
  count(*) AS objects,
  sum(size_bytes)::BIGINT AS total_bytes,
  max(modified_at) AS newest_at
FROM prefixes
WHERE folder = '' OR ends_with(folder, '/')
GROUP BY ALL
