WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT * FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT snapshot_id, account, node, path, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no, unnest(l) AS line
FROM (SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END AS l FROM cur) WHERE len(l) > 0
