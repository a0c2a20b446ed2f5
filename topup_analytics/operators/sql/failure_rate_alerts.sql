-- Hours whose failure rate exceeds the pooled rate of the province's 168 hours before by more than 0.10.
SELECT h.province_code, h.req_date, h.req_hour, h.n AS order_count, h.failed AS fail_count,
       h.failed / h.n AS fail_rate, sum(b.failed) / sum(b.n) AS trailing_fail_rate
FROM hourly h JOIN hourly b
  ON h.province_code IS NOT DISTINCT FROM b.province_code AND b.hour BETWEEN h.hour - 168 AND h.hour - 1
GROUP BY ALL
HAVING 10 * (h.failed * sum(b.n) - sum(b.failed) * h.n) > h.n * sum(b.n)
