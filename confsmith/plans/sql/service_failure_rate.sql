SELECT CAST(began_at AS DATE) AS day, service, count(*) AS n_steps,
       count(*) FILTER (WHERE exit_code <> 0) AS n_failed,
       count(*) FILTER (WHERE exit_code IS NULL) AS n_hung,
       (count(*) FILTER (WHERE exit_code <> 0)) / count(*) AS failure_rate
FROM service_runs WHERE script = 'start' GROUP BY ALL
