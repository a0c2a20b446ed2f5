-- The three codes with most failed requests, ties by code, NULL last.
SELECT r.rank, r.province_code, COALESCE(d.province, '未知省份') AS province, r.fail_count
FROM (
    SELECT CAST(row_number() OVER (ORDER BY fail_count DESC, province_code ASC NULLS LAST) AS INTEGER) AS rank,
           province_code, fail_count
    FROM (SELECT province_code, sum(1 - ok) AS fail_count FROM requests GROUP BY province_code)
) r LEFT JOIN dim d ON r.province_code = d.province_code
WHERE r.rank <= 3
