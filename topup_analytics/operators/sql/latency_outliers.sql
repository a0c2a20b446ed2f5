-- Successful notices below zero or above their date's nearest-rank 99th percentile latency.
, ok_notices AS (SELECT * FROM notices WHERE ok = 1),
p99 AS (
    SELECT req_date, min(latency_ms) AS day_p99_ms FROM (
        SELECT req_date, latency_ms,
               sum(n) OVER (PARTITION BY req_date ORDER BY latency_ms ROWS UNBOUNDED PRECEDING) AS cum,
               sum(n) OVER (PARTITION BY req_date) AS total
        FROM (SELECT req_date, latency_ms, count(*) AS n FROM ok_notices GROUP BY 1, 2))
    WHERE cum * 100 >= total * 99 GROUP BY req_date
)
SELECT o.topic, o."partition", o."offset", o.req_date, o.order_id, o.latency_ms, p.day_p99_ms
FROM ok_notices o JOIN p99 p USING (req_date)
WHERE o.latency_ms < 0 OR o.latency_ms > p.day_p99_ms
