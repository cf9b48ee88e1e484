WITH nf AS (SELECT DISTINCT * FROM node_files),
cur AS (
  SELECT * FROM nf
  QUALIFY row_number() OVER (PARTITION BY account, node, path ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
, x AS (
  SELECT snapshot_id, path,
         CAST(len(list_filter(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END, lambda s: ends_with(s, chr(13)))) AS INTEGER) AS n_crlf,
         NOT ends_with(text, chr(10)) AS no_final_newline,
         CAST(len(list_filter(CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [] ELSE string_split(CASE WHEN ends_with(text, chr(10)) THEN left(text, length(text) - 1) ELSE text END, chr(10)) END, lambda s: regexp_matches(s, '[ \t]\r?$'))) AS INTEGER) AS n_trailing_blank
  FROM cur WHERE text IS NOT NULL AND text <> ''
)
SELECT * FROM x WHERE n_crlf > 0 OR no_final_newline OR n_trailing_blank > 0
