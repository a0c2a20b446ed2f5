-- Every distinct code of valid messages with its name or the unknown label.
SELECT c.province_code, COALESCE(d.province, '未知省份') AS province
FROM (SELECT DISTINCT province_code FROM accepted) c LEFT JOIN dim d ON c.province_code = d.province_code
