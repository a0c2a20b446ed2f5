-- Per log partition: end offset, the group's latest stored position and the records not yet read.
, positions AS (
    SELECT topic, "partition", next_offset AS committed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                     ORDER BY committed_at DESC, next_offset DESC) AS rn
        FROM offset_commits WHERE group_id = 'rt-monitor')
    WHERE rn = 1
),
offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM topup_log)
SELECT o.topic, o."partition", max(o."offset") + 1 AS end_offset, any_value(p.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE p.committed_offset IS NULL OR o."offset" >= p.committed_offset) AS pending_records
FROM offsets o LEFT JOIN positions p ON o.topic = p.topic AND o."partition" = p."partition"
GROUP BY o.topic, o."partition"
