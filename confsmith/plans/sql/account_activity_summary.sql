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
, acc AS (
  SELECT account FROM setup_answers UNION SELECT account FROM node_files
  UNION SELECT account FROM worker_changes UNION SELECT account FROM service_runs
)
SELECT a.account,
  (SELECT count(*) FROM c WHERE c.account = a.account) AS n_runs,
  (SELECT count(*) FROM c WHERE c.account = a.account AND reason IS NULL) AS n_valid,
  (SELECT count(*) FROM (SELECT DISTINCT node, path FROM node_files n WHERE n.account = a.account)) AS n_files,
  (SELECT count(DISTINCT change_id) FROM worker_changes w WHERE w.account = a.account) AS n_changes,
  (SELECT count(*) FROM service_runs s WHERE s.account = a.account AND script = 'start' AND exit_code <> 0) AS n_start_failures,
  greatest((SELECT max(answered_at) FROM setup_answers x WHERE x.account = a.account),
           (SELECT max(collected_at) FROM node_files x WHERE x.account = a.account),
           (SELECT max(changed_at) FROM worker_changes x WHERE x.account = a.account),
           (SELECT max(began_at) FROM service_runs x WHERE x.account = a.account)) AS last_seen
FROM acc a
