-- The ten codes with most notices, named after ranking, with success rate and percent.
SELECT r.rank, r.province_code, COALESCE(d.province, '未知省份') AS province, r.order_count, r.success_count,
       r.success_count / r.order_count AS success_rate,
       CAST(((2000 * r.success_count + r.order_count) // (2 * r.order_count)) / 10.0 AS DECIMAL(4,1)) AS success_pct
FROM (
    SELECT CAST(row_number() OVER (ORDER BY order_count DESC, province_code ASC NULLS LAST) AS INTEGER) AS rank,
           province_code, order_count, success_count
    FROM (SELECT province_code, count(*) AS order_count, sum(ok) AS success_count FROM notices GROUP BY province_code)
) r LEFT JOIN dim d ON r.province_code = d.province_code
WHERE r.rank <= 10
