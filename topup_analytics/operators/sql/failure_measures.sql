-- Per kind and start date: orders, successes, failures.
SELECT kind, req_date, count(*) AS order_count, sum(ok) AS success_count, sum(1 - ok) AS fail_count
FROM accepted GROUP BY kind, req_date
