-- Daily notice totals over each order id's earliest copy (NULL order ids all kept).
SELECT req_date, count(*) AS order_count, sum(ok) AS success_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS success_amount, sum(latency_ms) AS success_latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts, topic, "partition", "offset") AS rn
      FROM notices)
WHERE order_id IS NULL OR rn = 1
GROUP BY req_date
