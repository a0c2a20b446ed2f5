-- Valid requests with a NULL order id or no valid notice of the same order id.
SELECT r.topic, r."partition", r."offset", r.order_id, r.req_date, r.ok
FROM requests r
WHERE r.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM notices n WHERE n.order_id = r.order_id)
