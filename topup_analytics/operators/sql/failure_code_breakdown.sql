-- Failed valid messages per kind and exact result code as written.
SELECT a.kind, f.bussiness_rst AS result_code, count(*) AS records
FROM accepted a JOIN decoded_fields f USING (topic, "partition", "offset")
WHERE a.ok = 0 GROUP BY 1, 2
