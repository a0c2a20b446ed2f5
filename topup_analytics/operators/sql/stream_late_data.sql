-- Hourly notice volume by start hour, with the notices of each hour that arrived an hour or more late.
SELECT req_date, req_hour, sum(ok) AS success_count, CAST(sum(amount) AS DECIMAL(28,2)) AS success_amount,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(start_ts) >= 3600000000) AS late_notices
FROM notices GROUP BY req_date, req_hour
