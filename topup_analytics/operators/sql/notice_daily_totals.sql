-- Per start date: notice orders, successes, exact success amount, summed success latency.
SELECT req_date, count(*) AS order_count, sum(ok) AS success_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS success_amount, sum(latency_ms) AS success_latency_ms
FROM notices GROUP BY req_date
