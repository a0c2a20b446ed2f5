-- Per kind and start date: messages, late ones (an hour or more) and the longest delay.
SELECT kind, req_date, count(*) AS records,
       count(*) FILTER (WHERE lag_ms >= 3600000) AS late_records, max(lag_ms) AS max_lag_ms
FROM (SELECT kind, req_date,
             CAST(trunc((epoch_us(ingest_ts) - epoch_us(start_ts)) / 1000.0) AS BIGINT) AS lag_ms
      FROM accepted)
GROUP BY kind, req_date
