WITH f AS (
  SELECT node, account, CASE WHEN message IS NULL THEN NULL ELSE split_part(message, chr(10), 1) END AS first_line
  FROM service_runs WHERE script = 'start' AND exit_code IS NOT NULL AND exit_code <> 0
), per AS (SELECT node, count(*) AS n_failed, count(DISTINCT account) AS n_accounts FROM f GROUP BY node),
top AS (
  SELECT node, first_line AS top_error FROM (SELECT node, first_line, count(*) AS c FROM f WHERE first_line IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY node ORDER BY c DESC, first_line) = 1
)
SELECT p.node, p.n_failed, p.n_accounts, t.top_error,
       CAST(row_number() OVER (ORDER BY p.n_failed DESC, p.node) AS INTEGER) AS rank
FROM per p LEFT JOIN top t USING (node)
