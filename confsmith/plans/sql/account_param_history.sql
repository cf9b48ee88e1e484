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
, v AS (
  SELECT *, {'template_set': template_set, 'master': master, 'second': second, 'workers': workers, 'port_first': port_first, 'port_last': port_last} AS p FROM c WHERE reason IS NULL
), m AS (
  SELECT *, CASE WHEN lag(p) OVER w IS NULL OR lag(p) OVER w <> p THEN 1 ELSE 0 END AS new_v
  FROM v WINDOW w AS (PARTITION BY account ORDER BY answered_at, run_id)
), n AS (
  SELECT *, sum(new_v) OVER (PARTITION BY account ORDER BY answered_at, run_id ROWS UNBOUNDED PRECEDING) AS vid FROM m
), g AS (
  SELECT account, vid, arg_min(run_id, (answered_at, run_id)) AS first_run_id, min(answered_at) AS valid_from,
         arg_min(p, (answered_at, run_id)) AS p, count(*) AS n_runs
  FROM n GROUP BY account, vid
)
SELECT account, first_run_id, valid_from, lead(valid_from) OVER (PARTITION BY account ORDER BY vid) AS valid_to,
       p.template_set, p.master, p.second, p.workers, p.port_first, p.port_last, n_runs,
       lead(vid) OVER (PARTITION BY account ORDER BY vid) IS NULL AS is_current
FROM g
