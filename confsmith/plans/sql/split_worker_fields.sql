SELECT run_id, CAST(pos - 1 AS INTEGER) AS pos, field
FROM (
  SELECT run_id, unnest(f) AS field, unnest(generate_series(1, len(f))) AS pos
  FROM (SELECT run_id, regexp_extract_all(workers_raw, '[^ \t\n]+') AS f FROM setup_answers WHERE workers_raw IS NOT NULL)
  WHERE len(f) > 0
)
