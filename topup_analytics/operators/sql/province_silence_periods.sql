-- Successive successes of a province at least 30 minutes apart, with the failures between them.
SELECT province_code, silent_from, silent_until,
       (SELECT count(*) FROM notices f
        WHERE f.ok = 0 AND f.province_code IS NOT DISTINCT FROM p.province_code
          AND f.start_ts >= p.silent_from AND f.start_ts < p.silent_until) AS failed_notices
FROM (SELECT province_code, start_ts AS silent_from,
             lead(start_ts) OVER (PARTITION BY province_code ORDER BY start_ts) AS silent_until
      FROM (SELECT DISTINCT province_code, start_ts FROM notices WHERE ok = 1)) p
WHERE silent_until - silent_from >= INTERVAL 30 MINUTE
