-- Unrounded notice success rate per province code.
SELECT province_code, count(*) AS order_count, sum(ok) AS success_count, sum(ok) / count(*) AS success_rate
FROM notices GROUP BY province_code
