-- Every valid notice with its province name (unknown label for unlisted or NULL codes).
SELECT n.topic, n."partition", n."offset", n.province_code, COALESCE(d.province, '未知省份') AS province
FROM notices n LEFT JOIN dim d ON n.province_code = d.province_code
