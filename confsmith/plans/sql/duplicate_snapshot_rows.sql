SELECT snapshot_id, any_value(account) AS account, any_value(node) AS node, any_value(path) AS path, count(*) AS n_rows
FROM node_files GROUP BY snapshot_id HAVING count(*) > 1
