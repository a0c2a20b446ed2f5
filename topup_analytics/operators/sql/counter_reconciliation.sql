-- Stored counters beside those recomputed from the log.
SELECT COALESCE(s.hash_key, d.hash_key) AS hash_key, COALESCE(s.field, d.field) AS field, s.value AS stored_value,
       CAST(d.delta AS BIGINT) AS log_value, CAST(s.value - d.delta AS BIGINT) AS difference
FROM (SELECT * FROM stored WHERE hash_key[1:2] IN ('A-', 'B-')) s
FULL JOIN deltas d ON s.hash_key = d.hash_key AND s.field = d.field
