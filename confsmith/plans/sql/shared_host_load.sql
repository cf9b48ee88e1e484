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
, r AS (
  SELECT DISTINCT account, host, role FROM (
    SELECT account, master AS host, 'master' AS role FROM lv
    UNION ALL SELECT account, second, 'second' FROM lv
    UNION ALL SELECT account, unnest(workers), 'worker' FROM lv)
)
SELECT r.host, count(*) FILTER (WHERE role = 'master') AS n_master, count(*) FILTER (WHERE role = 'second') AS n_second,
       count(*) FILTER (WHERE role = 'worker') AS n_worker, count(DISTINCT account) AS n_accounts,
       r.host IN (SELECT host FROM lab_hosts) AS in_inventory
FROM r GROUP BY r.host
