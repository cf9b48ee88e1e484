WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT * FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT c.account, c.node, c.path, c.snapshot_id, c.collected_at, c.text, k.n_snapshots
FROM cur c JOIN (SELECT account, node, path, count(DISTINCT snapshot_id) AS n_snapshots FROM nf GROUP BY ALL) k
  USING (account, node, path)
