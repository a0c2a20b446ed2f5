-- End minus start in milliseconds of every valid notice, failed or not.
SELECT topic, "partition", "offset", epoch_ms(end_ts) - epoch_ms(start_ts) AS latency_ms
FROM judged WHERE kind = 'notice' AND reason IS NULL
