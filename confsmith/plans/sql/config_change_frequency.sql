WITH nf AS (SELECT DISTINCT snapshot_id, account, node, path, collected_at, text FROM node_files),
o AS (
  SELECT *, lag(text) OVER w AS prev_text, row_number() OVER w AS rn
  FROM nf WINDOW w AS (PARTITION BY account, node, path ORDER BY collected_at, snapshot_id)
)
SELECT account, node, path, count(*) AS n_snapshots,
       count(*) FILTER (WHERE rn > 1 AND text IS DISTINCT FROM prev_text) AS n_changes,
       min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM o GROUP BY ALL
