WITH p AS (
  SELECT *,
         lower(regexp_replace(master_raw, '^\s+|\s+$', '', 'g')) AS master,
         lower(regexp_replace(second_raw, '^\s+|\s+$', '', 'g')) AS second,
         coalesce(regexp_extract_all(lower(workers_raw), '[^ \t\n]+'), []) AS workers,
         regexp_replace(ports_raw, '^\s+|\s+$', '', 'g') AS pr
  FROM setup_answers
), q AS (
  SELECT *,
         CASE WHEN regexp_matches(pr, '^([0-9]+)\s+([0-9]+)$') THEN try_cast(regexp_extract(pr, '^([0-9]+)\s+([0-9]+)$', 1) AS INTEGER) END AS port_first,
         CASE WHEN regexp_matches(pr, '^([0-9]+)\s+([0-9]+)$') THEN try_cast(regexp_extract(pr, '^([0-9]+)\s+([0-9]+)$', 2) AS INTEGER) END AS port_last
  FROM p
), c AS (
  SELECT *,
         CASE WHEN coalesce(master, '') = '' THEN 'missing_master'
              WHEN coalesce(second, '') = '' THEN 'missing_second'
              WHEN len(workers) = 0 THEN 'missing_workers'
              WHEN template_set IS NULL THEN 'missing_template_set'
              WHEN NOT coalesce(port_first <= port_last AND port_last <= 65535 AND port_last - port_first >= 15, false) THEN 'bad_ports'
         END AS reason
  FROM q
)
, lv AS (
  SELECT * FROM c WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY answered_at DESC, run_id DESC) = 1
)
, nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT *, CASE WHEN starts_with(path, '/home/' || account || '/') THEN substr(path, length('/home/' || account || '/') + 1) END AS file_path
  FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, s AS (SELECT DISTINCT * FROM template_slots),
j AS (
  SELECT cur.snapshot_id, cur.account, cur.node, cur.file_path, s.seq, s.line_no, s.pattern, s.prefix,
         (CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END)[s.line_no] AS line, len(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END) AS n
  FROM cur JOIN lv USING (account) JOIN s ON s.template_set = lv.template_set AND s.file_path = cur.file_path
  WHERE cur.text IS NOT NULL
)
SELECT snapshot_id, account, node, file_path, seq, line_no, pattern FROM j
WHERE line_no >= 1 AND line_no <= n AND (
  (prefix = '' AND contains(line, pattern)) OR
  (prefix <> '' AND ends_with(regexp_replace(line, '[ \t\r]+$', ''), pattern)))
