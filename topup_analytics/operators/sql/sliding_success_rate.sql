-- Notices in one-hour windows of start time sliding every fifteen minutes.
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       count(*) AS order_count, sum(ok) AS success_count, sum(ok) / count(*) AS success_rate
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, start_ts) - k * INTERVAL 15 MINUTE AS window_start, ok
      FROM notices, range(0, 4) t(k))
GROUP BY window_start
