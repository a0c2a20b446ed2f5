-- Notices and failures per province and start hour.
, hourly AS (
    SELECT province_code, req_date, req_hour, epoch_ms(start_ts) // 3600000 AS hour, count(*) AS n, sum(1 - ok) AS failed
    FROM notices GROUP BY ALL
)
