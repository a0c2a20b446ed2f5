-- Counter increments of this log and the stored snapshot merged per (hash_key, field).
, deltas AS (
    SELECT 'A-' || req_date AS hash_key, f.field,
           CASE f.field WHEN 'total' THEN count(*) WHEN 'success' THEN sum(ok)
                        WHEN 'money' THEN CAST(trunc(CAST(sum(amount) AS DECIMAL(28,2))) AS BIGINT)
                        ELSE sum(latency_ms) END AS delta
    FROM notices, (VALUES ('total'), ('success'), ('money'), ('time')) f(field)
    GROUP BY req_date, f.field
    UNION ALL
    SELECT 'B-' || req_date, 'total-' || req_minute, count(*) FROM notices GROUP BY req_date, req_minute
    UNION ALL
    SELECT 'B-' || req_date, 'success-' || req_minute, sum(ok) FROM notices GROUP BY req_date, req_minute
),
stored AS (SELECT DISTINCT hash_key, field, value FROM counter_snapshot),
merged AS (
    SELECT COALESCE(s.hash_key, d.hash_key) AS hash_key, COALESCE(s.field, d.field) AS field,
           CAST(COALESCE(s.value, 0) + COALESCE(d.delta, 0) AS BIGINT) AS value
    FROM stored s FULL JOIN deltas d ON s.hash_key = d.hash_key AND s.field = d.field
)
