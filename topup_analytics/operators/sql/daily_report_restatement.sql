-- A start date's totals over the notices that had arrived by the end of each arrival date.
SELECT k.req_date, k.known_date, count(*) AS order_count, sum(n.ok) AS success_count, sum(n.amount) AS success_amount,
       count(*) / any_value(a.n) AS complete_share
FROM (SELECT DISTINCT req_date, strftime(ingest_ts, '%Y%m%d') AS known_date FROM notices) k
JOIN notices n ON n.req_date = k.req_date AND strftime(n.ingest_ts, '%Y%m%d') <= k.known_date
JOIN (SELECT req_date, count(*) AS n FROM notices GROUP BY req_date) a ON a.req_date = k.req_date
GROUP BY k.req_date, k.known_date
