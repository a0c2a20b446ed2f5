-- One fact per valid request.
SELECT topic, "partition", "offset", req_date, req_hour, req_minute, province_code, order_id, ok, amount
FROM requests
