-- Every output of the monitor over the whole log as batch 0, summarised.
SELECT name AS output, row_count, CAST(measure_total AS BIGINT) AS measure_total, amount_total FROM report_totals
UNION ALL
SELECT 'daily_counters', count(*), sum(value) FILTER (WHERE field = 'total'), NULL FROM merged WHERE starts_with(hash_key, 'A-')
UNION ALL
SELECT 'minute_counters', count(*), sum(value) FILTER (WHERE starts_with(field, 'total-')), NULL FROM merged WHERE starts_with(hash_key, 'B-')
UNION ALL
SELECT 'quarantine', count(*), count(*), NULL FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'positions', count(*), sum(next_offset), NULL FROM (
    SELECT COALESCE(l.next_offset, s.next_offset) AS next_offset
    FROM (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM topup_log GROUP BY 1, 2) l
    FULL JOIN stored_pos s ON l.topic = s.topic AND l."partition" = s."partition")
