-- Per province code: notice orders and successes.
SELECT province_code, count(*) AS order_count, sum(ok) AS success_count
FROM notices GROUP BY province_code
