-- Daily totals as whole-number counters; money truncated toward zero after the exact sum.
SELECT req_date, count(*) AS total, sum(ok) AS success,
       CAST(trunc(CAST(sum(amount) AS DECIMAL(28,2))) AS BIGINT) AS money, sum(latency_ms) AS time
FROM notices GROUP BY req_date
