-- Latency of successful notices per province code and start date.
SELECT province_code, req_date, count(*) AS success_count, sum(latency_ms) / count(*) AS mean_latency_ms,
       quantile_disc(latency_ms, 0.5) AS p50_ms, quantile_disc(latency_ms, 0.99) AS p99_ms
FROM notices WHERE ok = 1 GROUP BY province_code, req_date
