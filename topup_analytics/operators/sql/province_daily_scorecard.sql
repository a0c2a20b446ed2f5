-- Per start date and code: notice and request measures side by side, with the province name.
SELECT g.req_date, g.province_code, COALESCE(d.province, '未知省份') AS province,
       g.notice_orders, g.notice_successes, g.notice_amount, g.request_orders, g.request_failures
FROM (
    SELECT req_date, province_code,
           count(*) FILTER (WHERE kind = 'notice') AS notice_orders,
           COALESCE(sum(ok) FILTER (WHERE kind = 'notice'), 0) AS notice_successes,
           CAST(COALESCE(sum(amount) FILTER (WHERE kind = 'notice'), 0) AS DECIMAL(28,2)) AS notice_amount,
           count(*) FILTER (WHERE kind = 'request') AS request_orders,
           count(*) FILTER (WHERE kind = 'request' AND ok = 0) AS request_failures
    FROM accepted GROUP BY req_date, province_code
) g LEFT JOIN dim d ON g.province_code = d.province_code
