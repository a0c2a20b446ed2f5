-- All province codes numbered by notice orders descending, ties by code, NULL last.
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, province_code ASC NULLS LAST) AS INTEGER) AS rank,
       province_code, order_count, success_count
FROM (SELECT province_code, count(*) AS order_count, sum(ok) AS success_count FROM notices GROUP BY province_code)
