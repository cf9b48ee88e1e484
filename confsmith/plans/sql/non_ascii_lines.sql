WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT * FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, l AS (SELECT snapshot_id, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
        FROM (SELECT snapshot_id, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END AS ls FROM cur))
SELECT snapshot_id, line_no, CAST(length(regexp_replace(line, '[\x00-\x7F]', '', 'g')) AS INTEGER) AS n_non_ascii, line
FROM l WHERE regexp_matches(line, '[^\x00-\x7F]')
