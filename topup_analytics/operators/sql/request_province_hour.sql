-- Per code and start hour: successful requests and amount, named after grouping.
SELECT g.province_code, COALESCE(d.province, '未知省份') AS province,
       g.req_date || '-' || g.req_hour AS period, g.success_count, g.success_amount
FROM (SELECT province_code, req_date, req_hour, sum(ok) AS success_count,
             CAST(sum(amount) AS DECIMAL(28,2)) AS success_amount
      FROM requests GROUP BY 1, 2, 3) g
LEFT JOIN dim d ON g.province_code = d.province_code
