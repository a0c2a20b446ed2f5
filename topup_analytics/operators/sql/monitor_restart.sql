-- Daily notice totals of the valid notices a restart from stored positions reads.
SELECT n.req_date, count(*) AS order_count, sum(n.ok) AS success_count,
       CAST(sum(n.amount) AS DECIMAL(28,2)) AS success_amount, sum(n.latency_ms) AS success_latency_ms
FROM notices n JOIN stored_pos s ON n.topic = s.topic AND n."partition" = s."partition"
WHERE n."offset" >= s.next_offset
GROUP BY n.req_date
