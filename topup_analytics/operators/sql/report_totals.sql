-- Row counts and measure totals of the six report tables over the whole log as one batch.
, report_totals AS (
    SELECT 'api_general_province' AS name, count(*) AS row_count, sum(fail_count) AS measure_total,
           CAST(NULL AS DECIMAL(38,2)) AS amount_total
    FROM (SELECT n.req_date, COALESCE(d.province, '未知省份') AS province, n.req_hour, sum(1 - n.ok) AS fail_count
          FROM notices n LEFT JOIN dim d ON n.province_code = d.province_code GROUP BY 1, 2, 3)
    UNION ALL
    SELECT 'api_general_top', count(*), sum(order_count), NULL
    FROM (SELECT province_code, count(*) AS order_count FROM notices GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10)
    UNION ALL
    SELECT 'api_realtime_hour', count(*), sum(s), CAST(sum(a) AS DECIMAL(38,2))
    FROM (SELECT sum(ok) AS s, sum(amount) AS a FROM notices GROUP BY req_date, req_hour)
    UNION ALL
    SELECT 'api_failProvince', count(*), sum(f), NULL
    FROM (SELECT province_code, sum(1 - ok) AS f FROM requests GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 3)
    UNION ALL
    SELECT 'api_minuteCount', count(*), sum(s), CAST(sum(a) AS DECIMAL(38,2))
    FROM (SELECT sum(ok) AS s, sum(amount) AS a FROM requests GROUP BY province_code, req_date, req_hour, req_minute)
    UNION ALL
    SELECT 'api_hourCount', count(*), sum(s), CAST(sum(a) AS DECIMAL(38,2))
    FROM (SELECT sum(ok) AS s, sum(amount) AS a FROM requests GROUP BY province_code, req_date, req_hour)
)
