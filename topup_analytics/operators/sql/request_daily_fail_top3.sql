-- Per start date, the three codes with most failed requests, with failure rate.
SELECT r.req_date, r.rank, r.province_code, COALESCE(d.province, '未知省份') AS province,
       r.order_count, r.fail_count, r.fail_count / r.order_count AS fail_rate
FROM (
    SELECT req_date, province_code, order_count, fail_count,
           CAST(row_number() OVER (PARTITION BY req_date ORDER BY fail_count DESC, province_code ASC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT req_date, province_code, count(*) AS order_count, sum(1 - ok) AS fail_count
          FROM requests GROUP BY req_date, province_code)
) r LEFT JOIN dim d ON r.province_code = d.province_code
WHERE r.rank <= 3
