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
), o AS (
  SELECT *, CASE WHEN lag(script) OVER w IS DISTINCT FROM script THEN 1 ELSE 0 END AS new_run
  FROM service_runs WINDOW w AS (PARTITION BY account ORDER BY began_at, entry_id)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY account ORDER BY began_at, entry_id ROWS UNBOUNDED PRECEDING) AS rid FROM o
), g AS (
  SELECT account, rid, any_value(script) AS script, min(began_at) AS first_began, max(began_at) AS last_began,
         bool_and(coalesce(exit_code = 0, false)) AS ok
  FROM r GROUP BY account, rid
), ev AS (
  SELECT *, lag(script) OVER (PARTITION BY account ORDER BY rid) AS prev FROM g
  WHERE (script = 'start' AND ok) OR script = 'stop'
), iv AS (
  SELECT a.account, a.last_began AS up_at,
         (SELECT min(b.first_began) FROM ev b WHERE b.account = a.account AND b.script = 'stop' AND b.rid > a.rid) AS down_at
  FROM ev a WHERE a.script = 'start' AND (a.prev IS NULL OR a.prev = 'stop')
)
SELECT iv.account, iv.up_at, lv.run_id AS latest_run_id, lv.answered_at
FROM iv JOIN lv USING (account) WHERE iv.down_at IS NULL AND lv.answered_at > iv.up_at
