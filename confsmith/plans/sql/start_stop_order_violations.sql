WITH o AS (
  SELECT *, CASE WHEN lag(script) OVER w IS DISTINCT FROM script THEN 1 ELSE 0 END AS new_run
  FROM service_runs WINDOW w AS (PARTITION BY account ORDER BY began_at, entry_id)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY account ORDER BY began_at, entry_id ROWS UNBOUNDED PRECEDING) AS rid FROM o
), g AS (
  SELECT account, any_value(script) AS script, arg_min(entry_id, (began_at, entry_id)) AS first_entry_id,
         list(service ORDER BY began_at, entry_id) AS services
  FROM r GROUP BY account, rid
), q AS (
  SELECT *, CASE WHEN script = 'start' THEN ['dfs', 'yarn', 'spark'] ELSE ['spark', 'yarn', 'dfs'] END AS req FROM g
)
SELECT account, script, first_entry_id, services,
       CASE WHEN len(list_filter(req, lambda x: NOT list_contains(services, x))) > 0 THEN 'missing' ELSE 'order' END AS problem
FROM q WHERE services <> req
