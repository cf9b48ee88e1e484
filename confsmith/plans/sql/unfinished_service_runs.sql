SELECT entry_id, account, script, service, began_at, followed_by_entry_id FROM (
  SELECT *, lead(entry_id) OVER (PARTITION BY account ORDER BY began_at, entry_id) AS followed_by_entry_id
  FROM service_runs) WHERE ended_at IS NULL
