-- Notices named before grouping (unknown codes merge), failures per date, name and hour.
SELECT n.req_date, COALESCE(d.province, '未知省份') AS province, n.req_hour, sum(1 - n.ok) AS fail_count
FROM notices n LEFT JOIN dim d ON n.province_code = d.province_code
GROUP BY 1, 2, 3
