WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT * FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, adds AS (
  SELECT DISTINCT change_id, account, changed_at, lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host
  FROM worker_changes WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'add'
), j AS (
  SELECT c.snapshot_id, c.account, c.node, c.text,
         (SELECT coalesce(string_agg(a.host || chr(10), '' ORDER BY a.changed_at, a.change_id), '') FROM adds a
           WHERE a.account = c.account AND a.changed_at > c.collected_at) AS extra,
         (SELECT count(*) FROM adds a WHERE a.account = c.account AND a.changed_at > c.collected_at) AS n
  FROM cur c WHERE ends_with(c.path, '/hadoopConf/workers') AND c.text IS NOT NULL
)
SELECT snapshot_id, account, node,
       CASE WHEN n = 0 THEN text
            ELSE (CASE WHEN text <> '' AND NOT ends_with(text, chr(10)) THEN text || chr(10) ELSE text END) || extra END AS text,
       CAST(n AS INTEGER) AS n_added
FROM j
