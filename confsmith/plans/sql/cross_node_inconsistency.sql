WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT *, CASE WHEN starts_with(path, '/home/' || account || '/') THEN substr(path, length('/home/' || account || '/') + 1) END AS file_path
  FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, f AS (SELECT * FROM cur WHERE text IS NOT NULL AND file_path IS NOT NULL),
v AS (SELECT account, file_path, text, count(*) AS c FROM f GROUP BY ALL),
ref AS (
  SELECT account, file_path, arg_min(text, (-c, text)) AS ref_text, count(*) AS n_variants
  FROM v GROUP BY ALL HAVING count(*) > 1
)
SELECT f.account, f.file_path, count(DISTINCT f.node) AS n_nodes, any_value(ref.n_variants) AS n_variants,
       list_sort(list(f.node) FILTER (WHERE f.text <> ref.ref_text)) AS odd_nodes
FROM f JOIN ref USING (account, file_path) GROUP BY f.account, f.file_path
