WITH RECURSIVE links AS MATERIALIZED {{table_lineage_edges}},
paths (source_table, downstream_table, hops) USING KEY (source_table, downstream_table) AS (
  SELECT source_table, target_table, 1 FROM links
  UNION ALL
  SELECT DISTINCT paths.source_table, links.target_table, hops + 1
  FROM paths
  JOIN links ON links.source_table = paths.downstream_table
  WHERE links.target_table <> paths.source_table AND NOT EXISTS (
    FROM recurring.paths known WHERE known.source_table = paths.source_table AND known.downstream_table = links.target_table
  )
)
SELECT there.*, back.hops IS NOT NULL AS circular
FROM paths there
LEFT JOIN paths back ON back.source_table = there.downstream_table AND back.downstream_table = there.source_table
