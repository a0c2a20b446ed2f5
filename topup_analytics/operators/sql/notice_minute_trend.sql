-- Per start date, hour and minute: notice orders and successes.
SELECT req_date, req_hour, req_minute, count(*) AS order_count, sum(ok) AS success_count
FROM notices GROUP BY req_date, req_hour, req_minute
