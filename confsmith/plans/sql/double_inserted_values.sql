WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT *, CASE WHEN starts_with(path, '/home/' || account || '/') THEN substr(path, length('/home/' || account || '/') + 1) END AS file_path
  FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, s AS (SELECT DISTINCT file_path, line_no, prefix, binding = 'port' AS is_port FROM template_slots WHERE prefix <> ''),
j AS (
  SELECT cur.snapshot_id, cur.account, cur.node, s.line_no, s.prefix, s.is_port, (CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END)[s.line_no] AS line, len(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END) AS n
  FROM cur JOIN s ON s.file_path = cur.file_path WHERE cur.text IS NOT NULL
), r AS (
  SELECT *, regexp_replace(substr(line, strpos(line, prefix) + length(prefix)), '[ \t\r]+$', '') AS rest
  FROM j WHERE line_no >= 1 AND line_no <= n AND strpos(line, prefix) > 0
)
SELECT DISTINCT ON (snapshot_id, line_no) snapshot_id, account, node, line_no, prefix, rest FROM r
WHERE length(rest) > CASE WHEN is_port THEN 5 ELSE 1 END AND contains(substr(rest || rest, 2, 2 * length(rest) - 2), rest)
ORDER BY snapshot_id, line_no, prefix
