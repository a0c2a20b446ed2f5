-- Per hour of day over all dates: notices, successes and mean success latency.
SELECT req_hour, count(*) AS order_count, sum(ok) AS success_count,
       CASE WHEN sum(ok) > 0 THEN sum(latency_ms) / sum(ok) END AS mean_success_latency_ms
FROM notices GROUP BY req_hour
