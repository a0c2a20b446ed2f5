-- Per start date and minute of the hour, all hours merged.
SELECT req_date, req_minute, count(*) AS order_count, sum(ok) AS success_count
FROM notices GROUP BY req_date, req_minute
