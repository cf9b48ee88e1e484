WITH d AS (SELECT DISTINCT change_id, account, changed_at, lower(trim(regexp_replace(action, '^\s+|\s+$', '', 'g'))) AS action,
                  lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS host FROM worker_changes)
SELECT account, string_agg(action || ' ' || host || chr(10), '' ORDER BY changed_at, change_id) AS text
FROM d GROUP BY account
