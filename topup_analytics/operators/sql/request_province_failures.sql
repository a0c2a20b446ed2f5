-- Per province code: failed requests.
SELECT province_code, sum(1 - ok) AS fail_count FROM requests GROUP BY province_code
