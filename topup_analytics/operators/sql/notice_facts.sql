-- One fact per valid notice.
SELECT topic, "partition", "offset", req_date, req_hour, req_minute, province_code, order_id, ok, amount, latency_ms
FROM notices
