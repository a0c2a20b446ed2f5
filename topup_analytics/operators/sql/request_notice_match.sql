-- Per non-null order id: valid requests and notices and the successes of each side.
SELECT order_id,
       count(*) FILTER (WHERE kind = 'request') AS requests,
       count(*) FILTER (WHERE kind = 'notice') AS notices,
       count(*) FILTER (WHERE kind = 'request' AND ok = 1) AS request_successes,
       count(*) FILTER (WHERE kind = 'notice' AND ok = 1) AS notice_successes
FROM accepted WHERE order_id IS NOT NULL GROUP BY order_id
