SELECT a.run_id, a.account,
       CAST(floor((epoch_us(a.received_at) - epoch_us(a.answered_at)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM setup_answers b
               WHERE b.account = a.account AND b.answered_at > a.answered_at AND b.received_at < a.received_at) AS superseded
FROM setup_answers a
WHERE epoch_us(a.received_at) - epoch_us(a.answered_at) > 86400000000
