-- Batch-independent totals of the monitor's outputs over the whole stream.
SELECT 'daily_counters' AS output, CAST(count(*) AS BIGINT) AS measure_total, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total FROM notices
UNION ALL SELECT 'minute_counters', count(*), NULL FROM notices
UNION ALL SELECT 'api_general_province', sum(1 - ok), NULL FROM notices
UNION ALL SELECT 'api_realtime_hour', sum(ok), CAST(sum(amount) AS DECIMAL(38,2)) FROM notices
UNION ALL SELECT 'api_minuteCount', sum(ok), CAST(sum(amount) AS DECIMAL(38,2)) FROM requests
UNION ALL SELECT 'api_hourCount', sum(ok), CAST(sum(amount) AS DECIMAL(38,2)) FROM requests
